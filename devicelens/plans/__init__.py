"""Jobs over a capture data set folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``. Jobs read only what they need
and leave planning to Catalyst; jobs that write (splits, reports, streams) write
below the session's checkpoint folder.
"""
