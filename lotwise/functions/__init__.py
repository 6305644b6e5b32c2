"""Column-level building blocks: text cleaning, HTML field extraction, amounts, dates, VIN and profile rules.

Every function returns a ``pyspark.sql.Column`` built from Spark's own expressions, so the work stays inside
whole-stage code generation and never round-trips through Python.
"""
