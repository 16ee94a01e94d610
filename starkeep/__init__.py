"""starkeep: incremental loading of a dimensional sales warehouse on Apache Spark.

The library ingests typed sales rows from CSV files and SQL databases, extracts
new rows by a high-water mark into a bronze layer, refines them into silver and
maintains a star schema with stable dense surrogate keys, type-1 dimensions and
repeatable fact upserts. Every step is a DataFrame or Spark SQL computation, so
the work is partitioned and shuffled by Spark rather than run on the driver.

Subpackages:

* ``sources``   -- readers and writers: Parquet, CSV landing files, JDBC, catalog tables.
* ``functions`` -- column expressions: model category, revenue per unit, lenient numbers, CSV fields.
* ``operators`` -- reusable relational building blocks: dense keys, prefix scans,
                   range filters, member lookups, upserts, the star join.
* ``plans``     -- the jobs: silver, dimensions, fact, incremental extraction,
                   end-to-end runs, replay, reports and data-quality checks.
* ``streaming`` -- Structured Streaming versions of ingestion, extraction and reporting.
"""

__version__ = "0.1.0"
