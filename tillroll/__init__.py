"""Customer analytics on Spark: from invoice lines to segments, churn, lifetime value and campaigns."""

__version__ = "0.1.0"
