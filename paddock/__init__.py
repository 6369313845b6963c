"""paddock: a Spark-native batch pipeline for motor-racing results.

It loads dated CSV and JSON drops into typed, partitioned Parquet tables, keeps
them current with upserts, updates and deletes, answers as-of questions from a
row-history table, and computes race results, season standings and long-run
driver and team rankings with DataFrame and Spark SQL operations.

Subpackages:

* ``sources``   - dataset declarations, raw-drop readers, table reads and writes
* ``functions`` - column expressions shared by the jobs
* ``operators`` - table-level operators: upsert, merge, delete, row history, audits
* ``plans``     - the jobs: loads, derived tables, reports, lap analytics, ranking
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
