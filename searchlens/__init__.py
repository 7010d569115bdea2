"""searchlens: analytics and click/booking prediction over hotel-search logs, on Spark.

Sub-packages:

* ``sources``   - readers of the log tables and landing files; text and table sinks.
* ``functions`` - per-row column expressions: calendar and price features.
* ``operators`` - DataFrame operators: clean-up, medians, features, splits,
  weekly series, evaluation, vector transforms and models.
* ``plans``     - the jobs: each takes a session and the folder of tables.
* ``streaming`` - incremental versions of the ingest and series jobs.
"""

__version__ = "0.1.0"
