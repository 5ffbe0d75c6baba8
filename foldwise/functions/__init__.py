"""Column-level expressions: math, text, arrays, weather, amounts.

Each function maps Columns to a Column and stays inside whole-stage code
generation; none is a Python UDF.
"""
