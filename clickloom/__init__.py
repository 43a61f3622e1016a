"""Video behaviour analytics on Spark: a layered daily warehouse, streaming jobs and reports."""

__version__ = "0.1.0"
