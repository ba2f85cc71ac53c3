"""Reusable DataFrame -> DataFrame operators: joins beyond equi-joins, and aggregation shapes."""
