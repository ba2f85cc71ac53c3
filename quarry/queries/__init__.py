"""Named queries: each is a function of ``(spark, base)``, where ``base`` holds the Parquet tables.

``*_SQL`` constants beside them state the same result as DuckDB SQL over
those tables, for testing.
"""
