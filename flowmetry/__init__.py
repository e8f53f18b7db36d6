"""flowmetry: Spark jobs for the data work around recurring pipelines.

Sub-packages:

* ``sources``   - table, file listing, CSV, JDBC and HTTP readers
* ``sinks``     - table, database and dated-folder writers
* ``functions`` - Column-level calendar, path, text and JSON functions
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, series,
  alerting, reports, checks, table upkeep, settings, snapshots)
* ``plans``     - end-to-end jobs over an export folder of tables
* ``streaming`` - Structured Streaming versions of ingest and alerting
"""
