"""Event patterns, schedule look-ups, delay levels and stored reports against plain Python versions over the same rows."""

from __future__ import annotations

import datetime
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.operators import delay_levels, events, flight_risk, schedules
from flightdeck.plans import event_queries, flight_queries, reports

MINUTE = datetime.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def enriched(spark, folder):
    return flight_queries.materialized_enriched(spark, folder)


@pytest.fixture(scope="module")
def updates(spark, folder):
    return events.decode_with_metadata(event_queries.messages(spark, folder), keep=("topic", "partition", "offset")).collect()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def clock(text):
    """Minutes after midnight, or nothing."""
    digits = text is not None and len(text) == 4 and text.isascii() and text.isdigit()
    return int(text[:2]) * 60 + int(text[2:]) if digits and (text == "2400" or int(text[:2]) < 24 and int(text[2:]) < 60) else None


def at(date, minutes):
    return datetime.datetime.combine(date, datetime.time()) + minutes * MINUTE


def test_only_one_whole_object_is_an_event(spark):
    """The texts are damaged on purpose for this test."""
    good = ['{"flight_id":"A"}', ' {"flight_id":"A","x":[1,{"y":"]}"}]}\n', '{"flight_id":"A","value":null}']
    bad = ['%s] junk {}', '%s]{"b":1}', "%s],[{}", '%s,{"a":1}', "%s}", "%s} x }", '%s,"y":{}', '%s}} junk {"a":{}', "%s]}"]
    texts = good + [text % good[0] for text in bad]
    messages = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(texts)], "offset long, value binary")
    found = {row.offset: row.flight_id for row in events.decode_with_metadata(messages, keep=("offset",)).collect()}
    assert found == {i: "A" if i < len(good) else None for i in range(len(texts))}
    assert {row.offset for row in messages.where(events.message_problem(F.col("value")) == "not_json").collect()} == set(range(len(good), len(texts)))


def test_event_schedule_match(spark, folder, enriched, updates):
    flights = defaultdict(list)
    last = lambda text: (text is None, text or "")
    for f in enriched.collect():
        if f.FlightDateParsed and clock(f.CRSDepTime) is not None:
            order = (last(f.FlightDate), last(f.Reporting_Airline), last(f.Flight_Number_Reporting_Airline))
            flights[f.Origin, f.Dest].append((at(f.FlightDateParsed, clock(f.CRSDepTime)), order, f))
    expected = []
    for u in updates:
        if u.origin is not None and u.destination is not None and u.event_time is not None:
            earlier = [f for f in flights[u.origin, u.destination] if f[0] <= u.event_time - datetime.timedelta(days=364)]
            latest = max((f[0] for f in earlier), default=None)
            match = min((f for f in earlier if f[0] == latest), key=lambda f: f[1], default=None)
            own = (match[2].Reporting_Airline, match[2].Flight_Number_Reporting_Airline, match[0], match[2].ArrDelayMinutes) if match else (None,) * 4
            expected.append((u.topic, u.partition, u.offset, u.origin, u.destination, u.event_time, u.delay_minutes, *own))
    assert rows_of(event_queries.event_schedule_match(spark, folder)) == sorted(expected, key=str)


@pytest.mark.parametrize("shortest", [30, 600])
def test_earliest_arrivals(enriched, shortest):
    day = datetime.date(2023, 7, 1)
    flights, departures = [], defaultdict(int)
    for f in enriched.collect():
        departures[f.Origin] += 1
        departs, arrives = clock(f.CRSDepTime), clock(f.CRSArrTime)
        if f.FlightDateParsed and f.FlightDateParsed >= day and f.Cancelled != 1 and departs is not None and arrives is not None:
            flights.append((at(f.FlightDateParsed, departs), at(f.FlightDateParsed, arrives + (1440 if arrives < departs else 0)), f.Origin, f.Dest))
    source = min(departures, key=lambda code: (-departures[code], code))
    best, legs = {}, 0
    while True:  # earliest arrivals with one more flight
        legs += 1
        further = dict(best)
        for departure, arrival, origin, dest in flights:
            ready = origin == source or origin in best and departure >= best[origin][0] + shortest * MINUTE
            if ready and dest != source and (dest not in further or arrival < further[dest][0]):
                further[dest] = (arrival, legs)
        if further == best:
            break
        best = further
    assert rows_of(schedules.earliest_arrivals(enriched, day, shortest)) == sorted(((code, *found) for code, found in best.items()), key=str)


def test_airports_disrupted_together(spark, folder):
    days = flight_queries.airport_disruption_days(spark, folder).cache()
    rows = days.collect()
    disrupted = defaultdict(set)
    for r in rows:
        if r.disruption_score is not None and r.disruption_score >= 1:
            disrupted[r.AirportCode].add(r.flight_date)
    dates = len({r.flight_date for r in rows})
    expected = [
        (a, b, len(common), len(disrupted[a]), len(disrupted[b]), len(common) * dates / (len(disrupted[a]) * len(disrupted[b])))
        for a, b in itertools.combinations(sorted(disrupted), 2) if (common := disrupted[a] & disrupted[b])
    ]
    assert rows_of(flight_risk.airports_disrupted_together(days, 1)) == sorted(expected, key=str)


def test_levels_are_the_cheapest_of_all_cuts():
    def cost(counts, delayed):
        n, d = sum(counts), sum(delayed)
        return -2 * sum(x * math.log(x / n) for x in (d, n - d) if x)

    rng = np.random.default_rng(6)
    for _ in range(30):
        counts = rng.integers(1, 30, 9)
        delayed = rng.binomial(counts, np.repeat(rng.random(3), 3))
        penalty = float(rng.uniform(0.5, 6))
        cuts = [[0, *cut] for k in range(9) for cut in itertools.combinations(range(1, 9), k)]
        price = lambda cut: penalty * (len(cut) - 1) + sum(cost(counts[a:b], delayed[a:b]) for a, b in itertools.pairwise([*cut, 9]))
        assert price(delay_levels.best_levels(counts, delayed, penalty)) == pytest.approx(min(map(price, cuts)))


def test_delay_levels_cover_all_flights(enriched):
    levels = delay_levels.delay_level_shifts(enriched).collect()
    known = enriched.where("Reporting_Airline is not null and FlightDateParsed is not null")
    assert sum(r.flights for r in levels) == known.count()
    assert sum(r.delayed_flights for r in levels) == known.where("IsDelayed").count()


def test_marts_read_only_their_own_columns(enriched):
    plan = enriched.groupBy("Season").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Season:string>" in plan
