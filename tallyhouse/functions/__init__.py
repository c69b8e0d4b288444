"""Spark SQL expression strings shared across jobs.

SQL strings work in ``selectExpr``, ``where``, ``expr`` and ``spark.sql`` alike, and a rule set over all
order columns is sent to the JVM in one call instead of one call per operator.
"""
