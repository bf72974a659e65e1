"""Airport-operations analytics on Spark.

The package turns raw flight-movement, vendor-booking and checkpoint feeds into
typed tables, checks the quality of hourly series, fits trend-and-seasonality
forecasts for many series at once, and produces rollups, variance reports and
alerts. Every operator takes and returns Spark DataFrames.

Layout:

- ``functions``: column expressions (feed-time reading, numeric coercion,
  payload flattening, seasonal and trend terms).
- ``sources``: declared schemas, table readers, the REST feed data source,
  JDBC history reads and the sinks.
- ``operators``: DataFrame-to-DataFrame transformations grouped by subject.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental versions of ingestion, alerting and rollups.
"""

__version__ = "0.1.0"
