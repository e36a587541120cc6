"""Composed jobs over the operators: full and incremental loads, reports."""
