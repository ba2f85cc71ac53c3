"""Property tests: operators against brute force on random inputs, odd rows included."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.vectorized import weighted_median
from quarry.operators.joins import array_member_full_join
from quarry.scratch import fresh_path
from quarry.sources import layout


@given(st.lists(st.tuples(st.floats(-1e6, 1e6, allow_nan=False), st.integers(1, 5)), min_size=1, max_size=40))
def testweighted_median_equals_expanded_median(pairs):
    values = np.array([v for v, _ in pairs])
    counts = np.array([c for _, c in pairs], dtype="int64")
    expanded = np.repeat(values, counts)
    assert math.isclose(weighted_median(values, counts), float(np.median(expanded)), rel_tol=1e-12, abs_tol=1e-9)


arrays = st.one_of(st.none(), st.lists(st.integers(0, 6), max_size=4))


@settings(max_examples=12, deadline=None)
@given(
    left=st.lists(arrays, max_size=6),
    right=st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=5),
)
def test_full_array_join_equals_theta_join(spark, left, right):
    lrows = [(i, a) for i, a in enumerate(left)]
    rrows = [(k, f"r{j}") for j, k in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "id int, arr array<int>")
    rdf = spark.createDataFrame(rrows, "k int, v string")
    got = sorted(
        (tuple(r) for r in array_member_full_join(ldf, "arr", rdf, "k").select("id", "k", "v").collect()), key=repr
    )
    pairs = [(i, k, v) for i, a in lrows for k, v in rrows if a is not None and k is not None and k in a]
    lonely_left = [(i, None, None) for i, a in lrows if not any(p[0] == i for p in pairs)]
    lonely_right = [(None, k, v) for k, v in rrows if not any(p[2] == v for p in pairs)]
    assert got == sorted(pairs + lonely_left + lonely_right, key=repr)


@settings(max_examples=6, deadline=None)
@given(rows=st.integers(0, 3000), parts=st.integers(1, 9), budget=st.integers(50, 700))
def test_record_budget_law(spark, rows, parts, budget):
    df = spark.range(0, rows, numPartitions=parts)
    out = fresh_path(spark, "budget-prop")
    layout.write_record_budget(df, out, budget)
    summary = layout.file_summary(spark, out).first()
    assert summary.rows == rows
    assert summary.files <= max(1, math.ceil(rows / budget))
    assert (summary.largest_file or 0) <= budget
