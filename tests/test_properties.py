"""Merge laws on generated rows: the result never depends on partitioning or on how
the rows are split into consecutive loads.  Generated rows are made up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.merge import insert_ignore, upsert_columns, upsert_last_wins

ORDER = ["f", "ts"]
COLS = ["k", "a", "b"]
ROW = st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 5), st.integers(0, 3),
                st.sampled_from(["x", "y", None]), st.sampled_from(["p", "q"]))


def _df(spark, rows, parts):
    return spark.createDataFrame(rows, "f string, ts int, k int, a string, b string") \
        .repartition(parts)


def _norm(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 4),
       cut=st.sampled_from(["f1", "f2"]))
def test_merges_ignore_layout_and_batching(spark, rows, parts, cut):
    df = _df(spark, rows, parts)
    one = _df(spark, rows, 1)
    early, late = df.where(f"f <= '{cut}'"), df.where(f"f > '{cut}'")
    for merge in (lambda t, r: upsert_columns(t, r, ["k"], ["b"], ORDER, COLS),
                  lambda t, r: upsert_last_wins(t, r, ["k"], ORDER, COLS),
                  lambda t, r: insert_ignore(t, r, ["k"], ORDER, COLS)):
        whole = _norm(merge(None, df))
        assert whole == _norm(merge(None, one))
        assert whole == _norm(merge(merge(None, early), late))
        assert whole == _norm(merge(merge(None, df), df.where(f"f > '{cut}'")))


NUMBER_TEXT = st.one_of(
    st.integers(-10**12, 10**13).map(str),
    st.integers(0, 10**6).map(lambda i: f"  {i} "),
    st.floats(0, 2e12, allow_nan=False).map(lambda x: f"{x:.5E}"),
    st.sampled_from(["", "   ", "n/a", "NaN", "1.5", "12x", "-0", "+7"]),
)


def _python_integer(text):
    t = text.strip()
    if t == "":
        return None
    try:
        return int(t)
    except ValueError:
        pass
    try:
        d = float(t)
    except ValueError:
        return None
    return int(d) if d == d and d.is_integer() and abs(d) < 9.0e18 else None


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_text_to_integer_matches_python(spark, texts):
    from starmart.functions.casts import text_to_integer
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_integer("t", "bigint")).collect()]
    assert got == [_python_integer(t) for t in texts]
