"""saleflake: retail sales ingestion, a snowflake warehouse and its reports on Spark."""

__version__ = "0.1.0"
