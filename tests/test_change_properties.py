"""Change operators against a plain-Python model on generated rows (NULL keys and repeats included)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.changes import MergeConflictError, delete_where, upsert_all

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", "c"])), max_size=8)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_upsert(target, source):
    """Source keys matching a stored row replace it; every source row is kept; NULL never matches."""
    source_keys = {k for k, _ in source if k is not None}
    repeated = {k for k, n in Counter(k for k, _ in source if k is not None).items() if n > 1}
    if repeated & {k for k, _ in target if k is not None}:
        return None
    return [r for r in target if r[0] is None or r[0] not in source_keys] + list(source)


@SLOW
@given(target=ROWS, source=ROWS)
def test_upsert_all_matches_model(spark, target, source):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    want = model_upsert(target, source)
    if want is None:
        try:
            upsert_all(t, s, ["k"])
        except MergeConflictError:
            return
        raise AssertionError("expected a conflict")
    got = [tuple(r) for r in upsert_all(t, s, ["k"]).collect()]
    assert Counter(got) == Counter(want)


@SLOW
@given(rows=ROWS)
def test_delete_where_keeps_unknown_conditions(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    got = [tuple(r) for r in delete_where(df, F.col("k") > 2).collect()]
    assert Counter(got) == Counter(r for r in rows if r[0] is None or not r[0] > 2)
