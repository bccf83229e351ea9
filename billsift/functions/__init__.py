"""Row-level building blocks.

`similarity` and `forest` are NumPy routines that run on executors. Everything else takes and returns Spark SQL
expression strings, which can be used in `selectExpr`, `where`, `F.expr` and `spark.sql`, and run in the JVM.
"""
