"""Latest-version dedup against a brute-force statement of the rule, on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators.dedup import latest_version, latest_version_within

BASE = dt.datetime(2026, 11, 1)

row = st.tuples(
    st.integers(0, 3),  # key
    st.integers(0, 2),  # version (seconds), often tied
    st.one_of(st.none(), st.sampled_from(["a", "B", "é", "ab", " a"])),
    st.one_of(st.none(), st.integers(-2, 2)),
    st.integers(0, 300),  # drives the storage partition
)


def brute_force(rows, part=None):
    best = {}
    for k, v, s, n, r in rows:
        key = (k, part(r)) if part else k
        rank = (v, (s is not None, s or ""), (n is not None, n or 0), r)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (k, BASE + dt.timedelta(seconds=v), s, n, r))
    return sorted((b[1] for b in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_latest_version_matches_rule(spark, rows):
    data = [(k, BASE + dt.timedelta(seconds=v), s, n, r) for k, v, s, n, r in rows]
    df = spark.createDataFrame(data, "k long, loaded_at timestamp, s string, n int, r long").repartition(3)
    got = sorted((tuple(x) for x in latest_version(df, ["k"]).collect()), key=repr)
    assert got == brute_force(rows)
    within = latest_version_within(df, ["k"], "r div 100")
    assert sorted((tuple(x) for x in within.collect()), key=repr) == brute_force(rows, lambda r: r // 100)
    assert sorted((tuple(x) for x in latest_version(within, ["k"]).collect()), key=repr) == got
