"""Scalar expression builders that take and return Spark SQL expression strings.

SQL strings nest freely inside lambda functions and reach the JVM in a single call regardless of
size, whereas each `Column` operation needs its own call. Data is never interpolated into them.
"""
