"""Column expressions composed of Spark built-in functions; none of them runs Python per row.

Each parser takes a column name and is written as a single SQL expression. Every query uses
them, and building them through individual Column API calls would add seconds of round trips
between Python and the JVM per plan.
"""
