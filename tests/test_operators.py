"""Hand-written edge cases for the operators, checked against exact expectations or brute force."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecograph.functions.landcover import dominant_class
from ecograph.functions.text import html_to_text, normalize_entity
from ecograph.functions.timeparse import compact_time_to_timestamp, compact_time_valid
from ecograph.operators import crawl, extraction, landcover, news, spatial, vector_index, vectors
from ecograph.operators import graph as graph_ops
from ecograph.session import new_run_dir
from ecograph.sources.schemas import CLASS_NAMES, GAZETTEER, NEWS_INDEX, REPLIES, SCENES


def test_compact_time(spark):
    df = spark.createDataFrame([(20240126000000,), (20240230120000,), (20241301000000,), (20240101,),
                                (202401011200,), (None,), (20240101235960,)], "d long")
    rows = df.select(compact_time_valid(F.col("d")).alias("v"), compact_time_to_timestamp(F.col("d")).alias("t")).collect()
    assert [r.v for r in rows] == [True, False, False, False, False, False, False]
    assert rows[0].t == dt.datetime(2024, 1, 26)


def test_select_news_filters(spark):
    rows = [
        ("a", "u1", 20240126000000, "ENV_WATERWAYS;", "1#Nepal#NP"),
        ("b", "u2", 20240125235959, "ENV_WATER;", "1#Nepal#NP"),
        ("c", "u3", 20241301000000, "ENV_WATER;", "1#Nepal#NP"),
        ("d", "u4", 20240127000000, "ENVXWATER;", "1#Nepal#NP"),
        ("e", "u5", 20240127000000, "env_water;", "1#Nepal#NP"),
        ("f", "u6", 20240127000000, None, "1#Nepal#NP"),
        ("g", "u7", 20240128000000, "ENV_DEFORESTATION;", "4#Manas NP#IN"),
        ("g", "u7", 20240128000000, "ENV_DEFORESTATION;", "4#Manas NP#IN"),
    ]
    df = spark.createDataFrame(rows, NEWS_INDEX)
    out = news.select_news(df, dt.date(2024, 1, 31), days_ago=5, limit=None)
    assert sorted(r.gkg_id for r in out.collect()) == ["a", "d", "g"]
    top = news.select_news(df, dt.date(2024, 1, 31), days_ago=5, limit=2).collect()
    assert [r.gkg_id for r in top] == ["g", "d"]
    try:
        news.select_news(df, dt.date(2024, 1, 31), themes=[])
        raise AssertionError("empty themes must fail")
    except ValueError:
        pass


def test_html_to_text(spark):
    # made-up pages for the test
    pages = [
        ('<html><head><title>T</title><script>var t="</p>";</script><style>p{}</style></head><body><nav>Home</nav>'
         '<article><p>The Factory &amp; the River&#33;</p><p>Second&nbsp;line</p></article><footer>x</footer></body></html>'),
        '<html><body><header>H</header><div><p>Body <b>bold</b> text &#x41;</p><!-- c --></div><aside>A</aside></body></html>',
        '<article><p>Unclosed <br>tail',
        '',
    ]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r.t for r in df.select(html_to_text(F.col("html")).alias("t")).collect()]
    assert got == ["The Factory & the River! Second line", "Body bold text A", "Unclosed tail", ""]


def test_normalize_entity(spark):
    df = spark.createDataFrame([("The  Bagmati River",), ("Theatre",), ("a",), (None,), (" An  Old\tMill ",)], "e string")
    got = [r.n for r in df.select(normalize_entity(F.col("e")).alias("n")).collect()]
    assert got == ["bagmati river", "theatre", None, None, "old mill"]


def _replies(spark, texts):
    rows = [(i, f"g{i}", f"u{i}", dt.datetime(2024, 1, 1), "m", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), t, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, REPLIES)


def test_parse_replies_and_rejects(spark):
    obj = {"subject_entity": "Factory", "relationship": "pollutes", "object_entity": "river",
           "latitude": "27.5", "longitude": 85.25, "country_code": "np", "extra": 1}
    # made-up model replies, including broken ones
    texts = [
        "```json\n" + json.dumps([obj, obj]) + "\n```",
        "[]",
        '[{"subject_entity": "x"',
        json.dumps(obj),
        "[3]",
        "[null]",
        '[{"latitude": NaN, "longitude": "abc"}] trailing note',
        "Sorry, no triples.",
    ]
    r = _replies(spark, texts)
    parsed = extraction.parse_replies(r).orderBy("gkg_id", "triple_pos").collect()
    assert [(p.gkg_id, p.triple_pos) for p in parsed] == [("g0", 0), ("g0", 1), ("g6", 0)]
    assert parsed[0].latitude == 27.5 and parsed[0].longitude == 85.25 and parsed[0].country_code == "np"
    assert parsed[2].latitude is None and parsed[2].longitude is None
    rej = {x.gkg_id: x.reason for x in extraction.reply_rejects(r).collect()}
    assert rej == {"g2": "invalid_json", "g3": "not_array", "g4": "bad_element", "g5": "bad_element",
                   "g7": "invalid_json"}


def test_chosen_reply_and_call_failed(spark):
    t0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", "u", dt.datetime(2024, 1, 1), "m", t0, None, "INTERNAL"),
        (2, "a", "u", dt.datetime(2024, 1, 1), "m", t0 + dt.timedelta(hours=1), "[]", None),
        (3, "a", "u", dt.datetime(2024, 1, 1), "m", t0 + dt.timedelta(hours=1), '[{"relationship": "x"}]', None),
        (4, "b", "u", dt.datetime(2024, 1, 1), "m", t0, None, "INTERNAL"),
        (5, "b", "u", dt.datetime(2024, 1, 1), "m", t0 + dt.timedelta(hours=2), None, "DEADLINE_EXCEEDED"),
    ]
    r = spark.createDataFrame(rows, REPLIES)
    ch = {x.gkg_id: x.call_id for x in extraction.chosen_replies(r).collect()}
    assert ch == {"a": 2}
    rej = [(x.gkg_id, x.reason, x.call_id) for x in extraction.reply_rejects(r).collect()]
    assert rej == [("b", "call_failed", 5)]


def test_ground_locations(spark):
    gaz = spark.createDataFrame([
        (2, "Dhulimota  Bazar", 28.1, 84.2, "NP", "P", "a", None),
        (1, "dhulimota bazar", 28.0, 84.0, "IN", "P", "a", None),
        (3, "Kathmandu", 27.7, 85.3, "NP", "P", "a", None),
    ], GAZETTEER)
    trip = spark.createDataFrame([
        ("g", 0, " DHULIMOTA BAZAR ", None, 84.9, "np "),
        ("g", 1, "Kathmandu", 1.0, 2.0, None),
        ("g", 2, "Nowhere", None, None, "NPL"),
    ], "gkg_id string, triple_pos int, location_context string, latitude double, longitude double, country_code string")
    got = {r.triple_pos: r for r in extraction.ground_locations(trip, gaz).collect()}
    assert (got[0].place_id, got[0].latitude, got[0].longitude, got[0].country_code) == (1, 28.0, 84.0, "NP")
    assert (got[1].latitude, got[1].longitude, got[1].country_code) == (1.0, 2.0, "NP")
    assert (got[2].place_id, got[2].latitude, got[2].country_code) == (None, None, None)


def _square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_point_in_polygon(spark):
    outline = _square(0.0, 0.0, 1.0, 1.0)
    hole = _square(0.6, 0.6, 0.8, 0.8)
    notch = [{"lon": 2.0, "lat": 0.0}, {"lon": 3.0, "lat": 0.0}, {"lon": 3.0, "lat": 1.0}, {"lon": 2.5, "lat": 0.5},
             {"lon": 2.0, "lat": 1.0}, {"lon": 2.0, "lat": 0.0}]
    tiles = spark.createDataFrame([(10, 2023, 5000, [outline, hole]), (11, 2023, 100, [notch]),
                                   (9, 2024, 7, [outline])],
                                  "tile_id long, year int, npp long, geography_polygon array<array<struct<lon:double,lat:double>>>")
    pts = spark.createDataFrame([
        (1, 0.2, 0.2, 2023), (2, 0.0, 0.5, 2023), (3, 0.7, 0.7, 2023), (4, 0.9, 2.5, 2023), (5, 0.2, 0.2, 2022),
        (6, 0.3, 2.5, 2023), (7, 0.2, 0.2, 2024),
    ], "pid long, latitude double, longitude double, year int")
    got = {r.pid: r.tile_id for r in spatial.containing_tile(pts, tiles, ["pid"]).collect()}
    assert got == {1: 10, 6: 11, 7: 9}


def _brute_richness(points, occ, r):
    out = {}
    for pid, la, lo in points:
        sp = set()
        n = 0
        for s, ola, olo in occ:
            if ola is None or olo is None:
                continue
            p1, p2 = math.radians(la), math.radians(ola)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(olo - lo) / 2) ** 2
            if 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a))) <= r:
                n += 1
                if s is not None:
                    sp.add(s)
        out[pid] = (len(sp), n)
    return out


def test_distance_join_matches_brute_force(spark):
    pts = [(1, 0.0, 0.0), (2, 0.0, 179.999), (3, 89.999, 0.0), (4, 27.5, 85.0)]
    occ = [("a", 0.00899, 0.0), ("b", 0.009, 0.0), ("c", 0.0, -179.999), ("d", 89.999, 180.0), ("a", 0.0, 0.0),
           (None, 0.0, 0.0), ("e", None, 1.0)]
    rnd = random.Random(3)
    occ += [(f"s{rnd.randint(0, 9)}", 27.5 + rnd.uniform(-0.02, 0.02), 85.0 + rnd.uniform(-0.02, 0.02)) for _ in range(400)]
    p = spark.createDataFrame(pts, "pid long, latitude double, longitude double")
    o = spark.createDataFrame(occ, "species string, decimallatitude double, decimallongitude double")
    for rows_per_split in (2_000_000, 5):
        got = {r.pid: (r.gbif_species_richness, r.n_occurrences)
               for r in spatial.species_richness(p, o, ["pid"], 1000.0, rows_per_split=rows_per_split).collect()}
        assert got == _brute_richness(pts, occ, 1000.0)
    assert got[1] == (1, 3)


def test_scene_window_and_classes(spark):
    t = dt.datetime(2024, 3, 1, 12, 0)
    scenes = spark.createDataFrame([
        (1, t - dt.timedelta(days=60), 84.9, 27.9, 85.1, 28.1, 0.01),
        (2, t + dt.timedelta(hours=23), 84.9, 27.9, 85.1, 28.1, 0.01),
        (3, t + dt.timedelta(days=1), 84.9, 27.9, 85.1, 28.1, 0.01),
    ], SCENES)
    pts = spark.createDataFrame([(28.0, 85.0, t)], "latitude double, longitude double, event_timestamp timestamp_ntz")
    got = landcover.scene_for_points(pts, scenes.filter("scene_id = 1")).collect()[0]
    assert got.scene_id == 1
    assert landcover.scene_for_points(pts, scenes.filter("scene_id <= 2")).collect()[0].scene_id == 2
    assert landcover.scene_for_points(pts, scenes.filter("scene_id = 3")).collect()[0].scene_id is None


def test_dominant_class_ties_and_nulls(spark):
    vals = {c: None for c in CLASS_NAMES}
    tie = dict(vals, crops=0.4, trees=0.4, water=0.1)
    df = spark.createDataFrame([tuple(vals.values()), tuple(tie.values())], ",".join(f"{c} double" for c in CLASS_NAMES))
    got = [r.d for r in df.select(dominant_class({c: F.col(c) for c in CLASS_NAMES}).alias("d")).collect()]
    assert got == [None, "crops"]


def test_label_mode_lowest_on_ties(spark):
    scenes = spark.createDataFrame([(1, dt.datetime(2023, 6, 1), 84.0, 27.0, 85.0, 28.0, 0.01)], SCENES)
    px = spark.createDataFrame([(1, 27.505, 84.505, lab) for lab in (3, 3, 1, 1)] + [(1, 27.515, 84.505, 5)],
                               "scene_id long, latitude double, longitude double, label int")
    pts = spark.createDataFrame([(27.505, 84.505, dt.datetime(2024, 1, 1, 9)), (27.505, 84.505, dt.datetime(2023, 6, 1, 9))],
                                "latitude double, longitude double, event_timestamp timestamp_ntz")
    got = landcover.label_at_points(pts, scenes, px, landcover.POINT, "event_timestamp").collect()
    assert [(r.label_id, r.dominant_land_cover) for r in got] == [(1, "trees")]


def test_vector_top_k_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(60):
        s = [rnd.gauss(0, 1) for _ in range(8)] if i % 7 else []
        o = [rnd.gauss(0, 1) for _ in range(8)] if i % 5 else []
        rows.append((f"e{i:02d}", s, o))
    kg = spark.createDataFrame(rows, "event_id string, subject_embedding array<double>, object_embedding array<double>")
    qs = [(f"q{j}", [rnd.gauss(0, 1) for _ in range(8)]) for j in range(4)] + [("qz", [0.0] * 8)]
    q = spark.createDataFrame(qs, "query_id string, vector array<double>")
    got = vectors.vector_top_k(spark, kg.repartition(3), q, 5).collect()

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    exp = []
    for qid, v in qs[:4]:
        sc = []
        for e, s, o in rows:
            c = [cos(v, x) for x in (s, o) if x]
            if c:
                sc.append((max(c), e))
        sc.sort(key=lambda x: (-round(x[0], 6), x[1]))
        exp += [(qid, r + 1, e) for r, (_, e) in enumerate(sc[:5])]
    assert sorted((r.query_id, r.rank, r.event_id) for r in got) == sorted(exp)


def test_pagerank_and_components(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("e", "e"), ("a", "b")]
    g = spark.createDataFrame(edges + [("x", None)], "subject_entity string, object_entity string")
    v, e = graph_ops.entity_vertices(g), graph_ops.entity_edges(g)
    pr = {r.id: r.pagerank for r in graph_ops.pagerank(v, e).collect()}
    names = sorted({x for ed in edges for x in ed} | {"x"})
    n = len(names)
    out = {a: [b for s, b in edges if s == a] for a in names}
    r = {k: 1 / n for k in names}
    for _ in range(500):
        dang = sum(r[k] for k in names if not out[k])
        r = {k: 0.15 / n + 0.85 * (sum(r[s] / len(out[s]) for s in names for t in out[s] if t == k) + dang / n)
             for k in names}
    assert all(abs(pr[k] - r[k]) / r[k] < 1e-6 for k in names)
    comp = {x.id: x.label for x in graph_ops.connected_components(v, e).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "x": "x"}


def test_page_text_latest_successful_fetch(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([
        (1, "u", t, 200, "<p>old</p>"), (2, "u", t + dt.timedelta(days=1), 200, "<p>new</p>"),
        (3, "u", t + dt.timedelta(days=2), 503, "<p>err</p>"), (4, "v", t, 404, "x"),
    ], "fetch_id long, url string, fetched_at timestamp, http_status int, html string")
    got = [(r.url, r.fetch_id, r.text, r.n_chars) for r in crawl.page_text(df).collect()]
    assert got == [("u", 2, "new", 3)]


def _clustered_events(spark, count=1500):
    """Made-up events whose vectors lie around forty centres; some share a vector, some have none."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 16))
    rows = [(f"e{i:04d}", *[(centres[rng.integers(40)] + 0.3 * rng.normal(size=16)).tolist() for _ in "so"])
            for i in range(count)]
    rows += [(f"copy{i:03d}", rows[0][1], []) for i in range(150)] + [("none", [], None), ("zero", [0.0] * 16, [])]
    events = spark.createDataFrame(rows, "event_id string, subject_embedding array<double>, object_embedding array<double>")
    asked = [(f"q{i}", (c + 0.3 * rng.normal(size=16)).tolist()) for i, c in enumerate(centres)]
    return events.repartition(3), spark.createDataFrame(asked + [("empty", []), ("same", rows[0][1])],
                                                        "query_id string, vector array<double>")


def test_vector_index_finds_nine_in_ten(spark):
    events, asked = _clustered_events(spark)
    folder = new_run_dir(spark, "test-index")
    vector_index.build_vector_index(events, folder)
    got, exact = {}, {}
    for found, rows in ((got, vector_index.search_vector_index(events, folder, asked)),
                        (exact, vectors.vector_top_k(spark, events, asked))):
        for r in rows.collect():
            found.setdefault(r.query_id, {})[r.rank] = (r.event_id, r.score)
    assert set(got) == set(exact) and all(sorted(found) == list(range(1, 11)) for found in got.values())
    hits = sum(len({e for e, _ in got[q].values()} & {e for e, _ in exact[q].values()}) for q in exact)
    assert hits >= 9 * len(exact)
    every = {(q, e): s for q, found in exact.items() for e, s in found.values()}
    assert all(s == pytest.approx(every[q, e]) for q in got for e, s in got[q].values() if (q, e) in every)
    # 151 events share one vector; the first ten of them by id are the answer.
    assert [got["same"][r][0] for r in range(1, 11)] == [f"copy{i:03d}" for i in range(10)]
    with pytest.raises(ValueError):
        vector_index.search_vector_index(events, folder, asked, k=101)


def test_vector_index_of_no_events(spark):
    events, asked = _clustered_events(spark, 1)
    folder = new_run_dir(spark, "test-index")
    vector_index.build_vector_index(events.limit(0), folder)
    assert vector_index.search_vector_index(events.limit(0), folder, asked).count() == 0
