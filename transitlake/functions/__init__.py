"""Column expressions: payload text, geometry and the city's local time.

Each function maps Columns to a Column and runs inside the JVM, so a table or
stream of any size is processed without Python per row.
"""
