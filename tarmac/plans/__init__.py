"""The named jobs. Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Jobs that write (silver appends, exports, fact and model tables, reports)
write below the session's shared checkpoint folder unless given a path.
"""

# The clock the jobs use when none is given: the end of the landed feeds' span.
REFERENCE_CLOCK = "2026-07-02T00:00:00Z"
