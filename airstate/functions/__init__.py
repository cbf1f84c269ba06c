"""Column expressions: time, geography and payload parsing.

All are built from native Spark SQL functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""
