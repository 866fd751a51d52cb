"""Load product catalogues and their reviews into Parquet tables, and analyse them with Spark."""

__version__ = "0.1.0"
