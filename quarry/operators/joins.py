"""Join shapes beyond Spark's plain equi-join.

The array-membership join is the main one: joining on
``array_contains(arr, key)`` plans a nested-loop join, quadratic in the two
sides.  Exploding the distinct elements and equi-joining gives the same rows
with a hash or sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_member_join(left: DataFrame, array_col: str, right: DataFrame, right_key: str) -> DataFrame:
    """Pairs (left row, right row) where the left array contains the right key.

    A value repeated in an array still matches once; NULL and empty arrays
    match nothing.  The helper element column is dropped from the result.
    """
    elem = "_member"
    exploded = left.withColumn(elem, F.explode(F.array_distinct(F.col(array_col))))
    return exploded.join(right, exploded[elem] == right[right_key], "inner").drop(elem)


def array_member_full_join(
    left: DataFrame, array_col: str, right: DataFrame, right_key: str, left_key: str | None = None
) -> DataFrame:
    """Full outer version of :func:`array_member_join`.

    Matched pairs, plus left rows whose array matched nothing (right columns
    NULL), plus right rows contained in no array (left columns NULL).  A
    partly matched array yields only its matched pairs.  Unmatched rows are
    found by anti-joins against the matched pairs, so no nested loop is
    planned.  With a unique ``left_key`` the left anti-join uses it; without
    one, rows are told apart by their array value, which needs no row id.
    """
    matched = array_member_join(left, array_col, right, right_key)
    if left_key is not None:
        lonely_left = left.join(matched.select(left_key), left_key, "left_anti")
    else:
        hit_arrays = matched.select(F.col(array_col).alias("_arr")).distinct()
        lonely_left = left.join(hit_arrays, left[array_col] == hit_arrays["_arr"], "left_anti")
    used_keys = matched.select(F.col(right_key).alias("_used")).distinct()
    lonely_right = right.join(used_keys, right[right_key] == used_keys["_used"], "left_anti")
    return matched.unionByName(lonely_left, allowMissingColumns=True).unionByName(
        lonely_right, allowMissingColumns=True
    )


def shares_element(a: str, b: str) -> Column:
    """True when two arrays have an element in common (non-empty intersection)."""
    return F.size(F.array_intersect(F.col(a), F.col(b))) > 0


def nested_pair_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Join keeping each side whole as one struct column.

    Each side is wrapped *before* the join, so an unmatched side is a NULL
    record rather than a record of NULL fields.
    """
    lk, rk = "_lkey", "_rkey"
    lw = left.select(F.col(left_key).alias(lk), F.struct(*[F.col(c) for c in left.columns]).alias(left_name))
    rw = right.select(F.col(right_key).alias(rk), F.struct(*[F.col(c) for c in right.columns]).alias(right_name))
    return lw.join(rw, lw[lk] == rw[rk], how).select(left_name, right_name)


def parent_join(df: DataFrame, id_col: str, parent_col: str, cols: Sequence[str]) -> DataFrame:
    """Pair each row with its parent row in the same table; the root drops out."""
    child = df.alias("child")
    parent = df.alias("parent")
    out = [F.col(f"child.{c}").alias(c) for c in cols] + [
        F.col(f"parent.{c}").alias(f"parent_{c}") for c in cols
    ]
    return child.join(parent, F.col(f"child.{parent_col}") == F.col(f"parent.{id_col}"), "inner").select(*out)
