"""Builders for scalar Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string, so the same definition works in
``selectExpr``, ``pyspark.sql.functions.expr`` and catalog view definitions.
"""
