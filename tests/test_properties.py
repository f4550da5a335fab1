"""Properties of the ranking and report operators on generated inputs."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.operators.ranking import bottom_k, rank_by_metric, ranked_sections, top_k
from flightlens.plans.reports import cancellation_counts_from, on_time_report_from
from tests.rows import records

carriers = st.text(alphabet="ABCXab", min_size=0, max_size=2)
delays = st.integers(min_value=-60, max_value=60).map(str)
flight = st.fixed_dictionaries({
    "Year": st.sampled_from(["1988", "1989", "NA"]),
    "UniqueCarrier": carriers,
    "ArrDelay": st.one_of(delays, st.just("NA")),
    "DepDelay": delays,
    "Cancelled": st.sampled_from(["0", "1", "1.0"]),
    "CancellationCode": st.sampled_from(["A", "B", "b", "", "NA", "Z"]),
})

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(st.lists(flight, min_size=0, max_size=25), st.integers(min_value=1, max_value=5))
def test_report_ignores_row_order_and_partitioning(spark, rows, parts):
    df = records(spark, rows)
    a = sorted(tuple(r) for r in on_time_report_from(df).collect())
    b = sorted(tuple(r) for r in on_time_report_from(
        df.orderBy(df.columns[::-1]).repartition(parts)).collect())
    assert a == b


@SETTINGS
@given(st.dictionaries(st.text(alphabet=string.ascii_uppercase, min_size=1, max_size=3),
                       st.sampled_from([0.0, 0.25, 0.5, 1.0]), min_size=0, max_size=9),
       st.integers(min_value=1, max_value=4))
def test_top_and_bottom_are_head_and_tail(spark, values, k):
    df = spark.createDataFrame(list(values.items()) or [], "key string, metric double")
    ranked = [(r["key"], r["value"]) for r in rank_by_metric(df, "key", "metric").orderBy("pos").collect()]
    top = [(r["key"], r["value"]) for r in top_k(df, "key", "metric", k).orderBy("pos").collect()]
    bottom = [(r["key"], r["value"]) for r in bottom_k(df, "key", "metric", k).orderBy("pos").collect()]
    n = len(ranked)
    assert top == ranked[:min(n, k)]
    assert bottom == ranked[n - min(n, k):]
    assert ranked == sorted(ranked, key=lambda kv: (-kv[1], kv[0]))
    assert ranked_sections(df, "key", "metric", k).count() == n + 2 * min(n, k)


@SETTINGS
@given(st.lists(flight, min_size=0, max_size=25))
def test_code_counts_sum_to_qualifying_rows(spark, rows):
    df = records(spark, rows)
    qualifying = sum(1 for r in rows if r["Cancelled"] == "1"
                     and r["CancellationCode"] not in ("NA", "", "CancellationCode"))
    counts = cancellation_counts_from(df).collect()
    assert sum(r["cancellations"] for r in counts) == qualifying


version_row = st.fixed_dictionaries({
    "FlightNum": st.sampled_from(["1", "2"]),
    "ArrDelay": st.sampled_from(["1", "10", "NA", ""]),
    "TailNum": st.sampled_from(["N1", "N2", "NA"]),
    "day": st.integers(min_value=0, max_value=2),
})


@SETTINGS
@given(st.lists(version_row, min_size=0, max_size=20))
def test_latest_version_is_the_brute_force_maximum(spark, rows):
    import datetime as dt

    from flightlens.plans.loads import latest_versions
    from flightlens.schema import FLIGHT_KEY, LAYOUT
    from tests.rows import full_row

    base = {"Year": "1990", "Month": "1", "DayofMonth": "2", "UniqueCarrier": "AA",
            "Origin": "AAA", "Dest": "BBB", "CRSDepTime": "900"}
    built = [dict(base, FlightNum=r["FlightNum"], ArrDelay=r["ArrDelay"], TailNum=r["TailNum"],
                  loaded_at=dt.datetime(1990, 3, 1) + dt.timedelta(days=r["day"])) for r in rows]
    df = records(spark, built)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    best = {}
    for r in built:
        fields = tuple(full_row(r))
        key = tuple(fields[LAYOUT.index(c)] for c in FLIGHT_KEY)
        cand = (r["loaded_at"], fields)
        if key not in best or cand > best[key]:
            best[key] = cand
    want = sorted((*f, "1990.csv", t) for t, f in best.values())
    assert got == want
