"""Row-level functions composed from Spark built-ins so that they run in the JVM.

Each takes and returns Spark SQL expression strings. The result can be passed to ``selectExpr``, ``where``
or ``functions.expr``, and can be part of a blocking rule.
"""
