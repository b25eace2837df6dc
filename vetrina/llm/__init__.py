"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage.  Every operator takes and returns
DataFrames; each module also holds the job that applies its operator to a folder of tables.
"""
