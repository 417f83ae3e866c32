"""Jobs of the feed.  Each job is a function of ``(spark, tables, ...)`` where
``tables`` is the folder holding the feed's Parquet tables; it returns the
job's result as a DataFrame (reading back what it wrote, for jobs that write)."""
