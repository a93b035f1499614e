"""Spark SQL expression builders. Each takes and returns SQL strings.

Strings are used instead of `Column` objects because every column operation is a JVM call. Tracing
a plan takes hundreds of them, which would add seconds before a job even starts.
"""
