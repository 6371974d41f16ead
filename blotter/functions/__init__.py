"""Column expressions that use only Spark's built-in functions, so they run inside the JVM.

Unless documented otherwise, each argument is a column name or any Spark SQL expression,
and the result is a ``Column``. Functions named ``*_sql`` return SQL strings for use in larger
expressions.
"""
