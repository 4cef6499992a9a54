"""PySpark analytics for page titles, link graphs, visitor logs and Q&A posts."""

__version__ = "0.1.0"
