"""vetrina: Spark jobs for a shop crawl, its product catalogue, catalogue search and a daily
panel forecast.

Subpackages:

* ``sources``: reading and writing the stored tables, TSV catalogue files, CSV panels, HTML pages;
* ``functions``: column expressions (tokenizers, number and date decoding, vector math) and the
  small per-token stemmers;
* ``operators``: DataFrame-to-DataFrame building blocks (analysis, index, search, catalogue,
  extraction, panel, forecast, sketches);
* ``plans``: the named jobs, each a function of a Spark session and a table folder;
* ``streaming``: the incremental versions of the jobs, with saved progress.
"""

__version__ = "0.1.0"
