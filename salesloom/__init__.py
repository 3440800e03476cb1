"""salesloom: retail sales analytics on Apache Spark.

Batch ETL of sales from a staging table, CSV and JSON exports and catalogue
pages into a snowflake warehouse and a data mart, reports and data-quality
checks over the stored warehouse, and Structured Streaming jobs over the
order topic.  Every job is a function from DataFrames to DataFrames, so
Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
