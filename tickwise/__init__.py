"""tickwise: a Spark-native pipeline for daily market-data archives.

The package ingests an archive of per-ticker price files, derives rolling
features (a trailing mean of volume and an exact trailing median of adjusted
close), publishes the results as Parquet or CSV, trains and evaluates a
random-forest model of trading volume, and scores request logs with it, in
batch or as a stream.

Layout:

* ``sources``   reading the archive tables, CSV files and publishing outputs
* ``functions`` column expressions (field parsing, naming, URL parsing, hashing)
* ``operators`` DataFrame -> DataFrame transformations
* ``plans``     end-to-end jobs that read tables by path and compose operators
* ``streaming`` Structured Streaming jobs over the request log and the archive
"""

__version__ = "0.1.0"
