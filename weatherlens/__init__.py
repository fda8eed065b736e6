"""weatherlens: city weather observations on Spark.

Geocode place names, ingest current-weather readings in batches or as a
stream, backfill earlier history with repeatable estimates, snapshot the
tables, and report temperature statistics, hottest and coldest cities and
rainy readings, all as DataFrame functions that scale with the cluster.

Subpackages
-----------
functions  column expressions: periods, time buckets, rain, URLs, draws
sources    table schemas, readers and writers, HTTP fetch, JDBC, snapshots
operators  analytics and payload parsing over DataFrames
plans      batch jobs and reports over a folder of tables
streaming  incremental ingest and continuously maintained reports
"""

__version__ = "0.1.0"
