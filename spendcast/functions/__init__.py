"""Column expressions, all evaluated in the JVM.

Each function takes and returns Spark SQL expression strings, the simplest being a column name. The results
are composable and work with ``selectExpr``, ``where``, ``functions.expr`` and ``spark.sql``. Each
expression is sent to Spark in a single call, which keeps large query plans cheap to build.
"""
