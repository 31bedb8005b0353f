"""Incidents and species near events equal a comparison of all pairs. All events and records are made up."""

import datetime as dt
import math
import random
import re

from ecograph.operators import incidents

EVENTS = "event_id string, article_id string, publish_date date, latitude double, longitude double"


def _metres(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def _events(count):
    rnd = random.Random(2)
    places = [(28 + rnd.uniform(0, 0.06), 84 + rnd.uniform(0, 0.06)) for _ in range(50)]
    return [(f"e{rnd.randrange(10**9):09}", f"a{rnd.randrange(60)}", dt.date(2024, 1, 1) + dt.timedelta(rnd.randrange(200)),
             *(places[0] if rnd.random() < 0.3 else rnd.choice(places))) for _ in range(count)]


def test_incidents_equal_all_pairs(spark):
    rows = _events(260)
    label = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows
             if a[0] < b[0] and abs((a[2] - b[2]).days) <= 5 and _metres(a[3:], b[3:]) <= 1000]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    expected = {}
    for event, article, day, _, _ in rows + [("x", "a1", None, 28.0, 84.0), ("y", "a1", dt.date(2024, 1, 1), None, None)]:
        expected.setdefault(label.get(event, event), []).append((article, day))
    got = incidents.group_incidents(spark.createDataFrame(
        rows + [("x", "a1", None, 28.0, 84.0), ("y", "a1", dt.date(2024, 1, 1), None, None)], EVENTS), rows_per_split=20)
    assert {tuple(r) for r in got.collect()} == {
        (i, len(e), len({a for a, _ in e}), min(d for _, d in e), max(d for _, d in e)) for i, e in expected.items()}
    assert 20 < len(expected) < 200


def test_species_count_events_articles_and_places_once(spark):
    rows, rnd = _events(80), random.Random(4)
    records = [(f"s{rnd.randrange(12)}", 28 + rnd.uniform(0, 0.06), 84 + rnd.uniform(0, 0.06)) for _ in range(60)]
    records += records[:9] + [(None, 28.03, 84.03), ("s1", None, None), ("far", 10.0, 10.0)]
    got = incidents.species_near_events(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(
        records, "species string, decimallatitude double, decimallongitude double"))
    expected = {}
    for species, *place in records:
        near = [r for r in rows if species and place[0] is not None and _metres(r[3:], place) <= 1000]
        if near:
            expected.setdefault(species, set()).update(near)
    assert {tuple(r) for r in got.collect()} == {
        (s, len(e), len({r[1] for r in e}), len({r[3:] for r in e}), max(r[2] for r in e)) for s, e in expected.items()}
    # Lists of places are not shuffled once for each species near them.
    assert not re.search(r"Aggregate \[species#\d+, places#", got._jdf.queryExecution().optimizedPlan().toString())
