"""viewscope: audience analytics for video watch logs on Apache Spark.

The package turns a raw watch log, a video catalogue and a table of known viewer
demographics into staged, cleaned event logs, audience reports, per-viewer feature
tables, token sequences and demographic models.  Every job is a Spark DataFrame plan:

* ``functions``  - column expressions (time parsing, clock arithmetic, labels, text runs)
* ``sources``    - declared schemas, table readers and writers, the working folder
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, features, reports)
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  - Structured Streaming versions of the ingest and activity jobs
"""

__version__ = "0.1.0"
