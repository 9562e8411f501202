"""Column-expression building blocks shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so callers can use it in ``select``/``where``/``groupBy`` and Catalyst keeps it
inside whole-stage code generation.
"""
