"""gatelens: bastion-host audit analytics and fleet health on Apache Spark.

Two families of jobs live here:

* audit analytics over exported bastion audit tables (logins, sessions,
  commands, file transfers, tickets): usage counts, distinct active users,
  peak days, daily series and top-k rankings;
* fleet health over captured inspection data (inventory CSVs, configuration
  files, raw probe output and database/cache status snapshots), turned into
  typed per-host tables, rule-based findings and one report row per run.

Every job is a DataFrame-to-DataFrame function made of built-in Spark
expressions, so Catalyst prunes columns, pushes time filters into the
Parquet scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
