"""Predefined queries on a snapshot, each a function of ``(spark, snapshot folder)``.

Each query with an exact result is paired with minimal reference SQL, written in DuckDB's dialect
against the snapshot's table names. Tests verify each query against its reference SQL.
"""
