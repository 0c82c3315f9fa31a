"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from
``pyspark.sql.functions``, so it runs JVM-side inside whole-stage codegen.
"""
