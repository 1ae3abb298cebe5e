"""Column expressions for numbers, timestamps, JSON payloads and market formulas.

Helpers ending in ``_sql`` take and return SQL strings. Large generated expressions are built as
strings because every ``Column`` operator costs about a dozen Py4J calls into the JVM.
"""
