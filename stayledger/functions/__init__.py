"""Scalar and aggregate expressions that use only Spark's built-in functions.

Each function takes and returns Spark SQL strings, so the same expression works in ``selectExpr``,
``where`` and ``spark.sql``, and is sent to the JVM in a single call regardless of its size.

Range checks deliberately reference the value twice (``x > low AND x < high``). This triggers common
subexpression elimination: the value is computed once, in a generated method small enough to be JIT-compiled.
"""
