"""Column expressions shared by the readers and the scoring operators.

All of them are built-in Spark SQL expressions, so they stay inside the JVM and,
where Spark allows it, inside whole-stage code generation.
"""
