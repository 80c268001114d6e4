"""Customer-retention analytics on Spark: from order history to measured campaign lift."""

__version__ = "0.1.0"
