"""Product-review analytics on Spark: clean raw records, load a star schema, enrich and report."""

__version__ = "0.1.0"
