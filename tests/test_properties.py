"""Property tests of predicates against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shadowsync.sources.scans import scan_key_range

keys = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=0, max_size=25, unique=True)
bound = st.tuples(st.integers(-1, 5), st.integers(-1, 5))


@settings(max_examples=15, deadline=None)
@given(keys, bound, bound, st.one_of(st.none(), bound), st.one_of(st.none(), st.integers(1, 6)))
def test_key_range_page(spark, rows, start, end, after, limit):
    df = spark.createDataFrame(rows or [(0, 0)], "a int, b int")
    if not rows:
        df = df.limit(0)
    got = [tuple(r) for r in scan_key_range(df, ["a", "b"], start=list(start), end=list(end),
                                            after=None if after is None else list(after), limit=limit).collect()]
    lo = after if after is not None else start
    want = sorted(r for r in rows if (r > lo if after is not None else r >= lo) and r < end)
    if limit is not None:
        want = want[:limit]
    assert got == want
