"""Cold-chain fleet telemetry and logistics analytics on Apache Spark.

Sub-packages:

* ``sources``    typed table readers, the device-envelope decoder and JSON export.
* ``functions``  column expressions shared by the operators (lenient JSON numbers,
                 number and instant formatting, enum ordering, stable ids).
* ``operators``  DataFrame -> DataFrame building blocks: rules and alerting,
                 ingest, liveness, dashboards, views, bulk record changes and
                 data quality.
* ``plans``      jobs over a folder of Parquet tables: read, compose operators,
                 optionally write the next tables.
* ``streaming``  Structured Streaming versions of ingest, alerting and liveness.
"""

