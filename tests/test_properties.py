"""Property tests: laws every comparison obeys, on small random tables built here."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from copyaudit import Comparison

ROWS = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]), st.integers(-2, 2)),
                max_size=12)
SCHEMA = "k int, v string, n int"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _summary(cmp):
    return cmp.summary().first()


@SETTINGS
@given(rows=ROWS)
def test_table_matches_itself_when_keys_unique(spark, rows):
    unique = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(unique, SCHEMA)
    r = _summary(Comparison(df, df, ["k"]))
    assert r.passed and r.matched_pairs == len(unique)


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_swapping_sides_swaps_missing_and_extra(spark, left, right):
    a, b = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    ab, ba = _summary(Comparison(a, b, ["k"])), _summary(Comparison(b, a, ["k"]))
    assert (ab.missing_keys, ab.extra_keys) == (ba.extra_keys, ba.missing_keys)
    assert ab.matched_pairs == ba.matched_pairs and ab.changed_pairs == ba.changed_pairs


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_unique_keys_partition_source_rows(spark, left, right):
    left = list({r[0]: r for r in left}.values())
    right = list({r[0]: r for r in right}.values())
    a, b = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    r = _summary(Comparison(a, b, ["k"]))
    assert r.source_rows == r.missing_keys + r.changed_pairs + r.same_pairs


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_repartitioning_changes_nothing(spark, left, right):
    a, b = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    one = _summary(Comparison(a, b, ["k"]))
    other = _summary(Comparison(a.repartition(3, "v"), b.repartition(5), ["k"]))
    assert one == other


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_pair_join_agrees_with_aggregate_counts(spark, left, right):
    a, b = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    cmp = Comparison(a, b, ["k"])
    r = _summary(cmp)
    assert cmp.pairs().count() == r.matched_pairs
    assert cmp.changed().count() == r.changed_pairs
