"""Runs SQL in DuckDB over a folder of tables."""

import os


def duckdb_rows(folder, sql):
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchall()
