"""Basketball box scores on Spark: from paginated JSON feeds to versioned tables, reports and models."""

__version__ = "0.1.0"
