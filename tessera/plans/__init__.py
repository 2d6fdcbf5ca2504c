"""End-to-end jobs over stored tables. Each public job takes ``(spark, data_dir)``, where
``data_dir`` holds the input tables as ``<name>.parquet``, and returns a DataFrame; jobs that
persist tables also take ``out_dir`` (default: a folder under the session's shared root)."""
