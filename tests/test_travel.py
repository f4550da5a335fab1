"""Queries over the aircraft log, against plain loops on made-up legs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from zoneinfo import ZoneInfo

import pytest

from flightlens.plans import legs as log
from flightlens.plans import travel
from tests.compare import same_rows
from tests.test_legs import LEG, ZONES

ZONE = dict(ZONES)
MINUTE = dt.timedelta(minutes=1)


def random_legs(seed, number=400, days=4, start=dt.datetime(1996, 4, 5)):
    """Made-up legs around a clock change, with repeats, gaps and missing times."""
    draw, rows = random.Random(seed), []
    for i in range(number):
        tail = f"N{draw.randint(1, 12)}"
        origin, dest = draw.sample([*ZONE, "???"] if i % 20 == 0 else list(ZONE), 2)
        out = start + draw.randint(0, days * 96) * 15 * MINUTE
        into = out + draw.randint(4, 16) * 15 * MINUTE
        late = draw.choice([0, 0, 5, 16, 40, 90]) * MINUTE
        rows.append((i, tail, origin, dest, out, into, draw.choice([out + late] * 9 + [None]), draw.choice([into + late] * 9 + [None]),
                     draw.choice([0, 5, 12, 30, None])))
    return rows + [(1000 + r[0], *r[1:]) for r in rows[::9]]


def utc(zone, time):
    return time and time.replace(tzinfo=ZoneInfo(ZONE[zone])).astimezone(dt.UTC).replace(tzinfo=None)


def once(rows):
    seen = {}
    for r in sorted(rows, reverse=True):
        seen[r[1:]] = r
    return sorted(seen.values())


def by_aircraft(rows):
    found = defaultdict(list)
    for i, tail, origin, dest, out, into, left, came, taxi in once(rows):
        if origin in ZONE and dest in ZONE:
            found[tail].append((utc(origin, out), i, origin, dest, utc(dest, into), utc(origin, left), utc(dest, came)))
    return {tail: sorted(own) for tail, own in found.items()}


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return random_legs(request.param)


@pytest.fixture
def legs(spark, rows):
    return spark.createDataFrame(rows, LEG)


@pytest.fixture
def timed(spark, legs):
    return log.legs_in_utc(legs, spark.createDataFrame(ZONES, "iata string, time_zone string"))


def test_most_aircraft_at_once(timed, rows):
    stays = defaultdict(list)
    for own in by_aircraft(rows).values():
        for a, b in pairwise(own):
            came, went = a[6] or a[4], b[5] or b[0]
            if a[3] == b[2] and came < went:
                stays[b[2]].append((came, went))
    expected = []
    for airport, own in stays.items():
        standing = {t: sum(a <= t < b for a, b in own) for t, _ in own}
        most = max(standing.values())
        expected.append((airport, len(own), most, min(t for t, n in standing.items() if n == most)))
    assert sorted(map(tuple, log.most_at_once(log.ground_stays(timed)).collect())) == sorted(expected)


def test_first_causes(timed, rows):
    expected = []
    for tail, own in by_aircraft(rows).items():
        late = [bool(r[5]) and r[5] > r[0] + 15 * MINUTE for r in own]
        for i, r in enumerate(own):
            k = i
            while late[k] and k and late[k - 1] and own[k - 1][3] == own[k][2] and own[k - 1][6] and own[k - 1][6] + 30 * MINUTE > own[k][0]:
                k -= 1
            if late[i]:
                expected.append((r[1], tail, own[k][1], own[k][2], (own[k][5] - own[k][0]) // MINUTE, i - k))
    assert max(r[-1] for r in expected) > 0
    assert sorted(map(tuple, log.first_causes(timed).collect())) == sorted(expected)


def test_connections(legs, rows):
    all_, missed = Counter(), Counter()
    for _, tail, origin, dest, _, into, _, came, _ in once(rows):
        for _, other, start, end, out, _, left, _, _ in once(rows):
            if start == dest and 45 * MINUTE <= out - into <= 180 * MINUTE and other != tail and end != origin and came and left:
                all_[dest] += 1
                missed[dest] += left < came + 30 * MINUTE
    got = travel.connections(log.unique_legs(legs)).collect()
    assert sorted(map(tuple, got)) == sorted((a, n, missed[a], missed[a] / n) for a, n in all_.items())


def test_earliest_arrivals(timed, rows):
    flown = [r for own in by_aircraft(rows).values() for r in own]
    hub = min(Counter(r[2] for r in flown).items(), key=lambda x: (-x[1], x[0]))[0]
    day = lambda t: t.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(ZONE[hub])).date()
    best = {}
    for _ in range(20):
        for out, _, origin, dest, into, *_ in flown:
            ready = dt.datetime.min if origin == hub else best.get((day(out), origin), dt.datetime.max - 30 * MINUTE) + 30 * MINUTE
            if day(out) == day(into) and dest != hub and out >= ready:
                best[day(out), dest] = min(into, best.get((day(out), dest), into))
    got = {(r["day"], r["airport"]): r["arrival_utc"] for r in travel.earliest_arrivals(timed).collect()}
    assert got == best


def test_last_taxi_outs(legs, rows):
    own = [r for r in once(rows) if r[6]]
    expected = []
    for r in own:
        seen = [(o[6] + o[8] * MINUTE, o[6], o[0], o[8]) for o in own
                if o[0] != r[0] and o[2] == r[2] and o[8] is not None and o[6] + o[8] * MINUTE <= r[6]]
        last = max(seen, default=None)
        expected.append((r[0], r[2], r[6], r[8], *((last[2], last[3], (r[6] - last[0]) // MINUTE) if last else (None,) * 3)))
    assert sorted(map(tuple, travel.last_taxi_outs(log.unique_legs(legs)).collect())) == sorted(expected)


def test_delay_periods_have_the_lowest_cost(spark):
    draw = random.Random(3)
    start = dt.datetime(1996, 1, 1, 8)
    delays = {a: [draw.choice(choices) + (shift if d >= 5 else 0) for d in range(9) for _ in range(6)]
              for a, choices, shift in (("UP", [0, 3, 9], 40), ("FLAT", [0, 3, 9], 0), ("SAME", [7], 0))}
    rows = [(i, "N1", a, "X", start + i // 6 * dt.timedelta(1), start, start + i // 6 * dt.timedelta(1) + d * MINUTE, None, None)
            for a, own in delays.items() for i, d in enumerate(own)]
    expected = []
    for a, own in delays.items():
        mean = lambda x: sum(x) / len(x)
        apart = lambda x: sum((y - mean(x)) ** 2 for y in x)
        each = 5 * apart(own) / len(own) * math.log(len(own))
        choices = [(0, *cut, 9) for k in range(9) for cut in combinations(range(1, 9), k)]
        cuts = min(choices, key=lambda c: (round(sum(apart(own[6 * i:6 * j]) + each for i, j in pairwise(c)), 6), len(c), c))
        means = [mean(own[6 * i:6 * j]) for i, j in pairwise(cuts)]
        expected += [(a, k + 1, (start + i * dt.timedelta(1)).date(), (start + (j - 1) * dt.timedelta(1)).date(), 6 * (j - i), means[k],
                      means[k] - means[k - 1] if k else None) for k, (i, j) in enumerate(pairwise(cuts))]
    assert [r[0] for r in expected] == ["UP", "UP", "FLAT", "SAME"]
    got = travel.delay_periods(spark.createDataFrame(rows, LEG)).collect()
    assert same_rows(list(map(tuple, got)), expected) is None


@pytest.mark.parametrize("name", ["missed_connections_by_airport", "earliest_arrivals_from_hub", "last_taxi_out_before_departure",
                                  "airport_delay_change_dates", "peak_aircraft_on_ground", "late_leg_first_causes"])
def test_queries_over_tables_and_without_legs(spark, odd, monkeypatch, name):
    module = travel if hasattr(travel, name) else log
    assert getattr(module, name)(spark, odd).count() > 0
    read = module.read_table
    monkeypatch.setattr(module, "read_table", lambda *a: read(*a).limit(0) if a[2] == "aircraft_legs" else read(*a))
    assert getattr(module, name)(spark, odd).count() == 0
