"""Episode-rating analytics for a whole catalog of TV series, on Apache Spark."""

__version__ = "0.1.0"
