"""eventmart: turn raw JSON activity logs into an analytics-ready star schema on Spark.

The package is organised the way a Spark job is put together:

* ``functions``  - column expressions (JSON value rules, timestamp parsing).
* ``sources``    - readers for raw deliveries, stored tables and JDBC.
* ``operators``  - DataFrame -> DataFrame building blocks (record classification,
  staging, surrogate keys, star-schema lookups, quality checks, reports).
* ``plans``      - whole jobs over a set of tables: staging runs, mart loads and the
  reports, each a function of ``(spark, tables_dir)``.
* ``streaming``  - the same work driven by Structured Streaming over an inbox.
"""

__version__ = "0.1.0"
