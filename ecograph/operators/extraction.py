"""From logged model replies to clean, grounded triples with provenance.

Steps: choose one reply per article, parse it into triples (or a reject reason),
fill places from the gazetteer, normalize entities and keep grounded triples of
articles whose page text is long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecograph.functions.replies import (
    TRIPLE_KEYS,
    clean_reply,
    coordinate,
    parse_element,
    reply_elements,
    reply_status,
    status_of_cleaned,
)
from ecograph.functions.embedding import let
from ecograph.functions.text import normalize_entity, place_name_key, strip_ws

MIN_TEXT_CHARS = 100


def chosen_replies(replies: DataFrame) -> DataFrame:
    """Per article, the successful call (null error, reply present) with the greatest
    requested_at, then the lowest call_id. Whole-row copies do not change the choice."""
    ok = replies.filter(F.col("error").isNull() & F.col("reply").isNotNull())
    best = ok.groupBy("gkg_id").agg(
        F.max_by(
            F.struct("call_id", "url", "event_timestamp", "reply"),
            F.struct(F.col("requested_at"), (-F.col("call_id")).alias("neg_call")),
        ).alias("b")
    )
    return best.select("gkg_id", "b.call_id", "b.url", "b.event_timestamp", "b.reply")


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per element of each article's chosen reply, before any cleaning."""
    return parse_chosen(chosen_replies(replies))


def parse_chosen(ch: DataFrame) -> DataFrame:
    """Triples of already chosen replies (gkg_id, url, event_timestamp, reply)."""
    # Elements of usable replies only. The outer form keeps Spark from filtering on the array first, for which it would
    # clean and parse each reply two more times.
    usable = let(clean_reply(F.col("reply")), lambda c: let(
        reply_elements(c), lambda e: F.when(status_of_cleaned(c, e) == "ok", e)))
    ch = ch.withColumn("elements", usable)
    rows = ch.select(
        "gkg_id", "url", "event_timestamp", F.posexplode_outer("elements").alias("triple_pos", "element")
    ).where("triple_pos IS NOT NULL")
    t = parse_element(F.col("element"))
    cols = [t[k].alias(k) for k in TRIPLE_KEYS if k not in ("latitude", "longitude")]
    return rows.select(
        "gkg_id", "url", "event_timestamp", F.col("triple_pos").cast("int").alias("triple_pos"),
        *cols[:6],
        coordinate(t["latitude"]).alias("latitude"),
        coordinate(t["longitude"]).alias("longitude"),
        *cols[6:],
    ).select(
        "gkg_id", "url", "event_timestamp", "triple_pos", "subject_entity", "subject_type", "relationship",
        "object_entity", "object_type", "location_context", "latitude", "longitude", "country_code",
    )


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """One row per article with any logged call: what came of it, and the call that decides.

    ``outcome`` is 'call_failed' when no call succeeded (then the latest failed call), otherwise the chosen reply's
    'ok', 'empty', 'not_array', 'bad_element' or 'invalid_json'.
    """
    chosen = chosen_replies(replies).select("gkg_id", reply_status(F.col("reply")).alias("outcome"), "call_id")
    ok_ids = replies.filter(F.col("error").isNull() & F.col("reply").isNotNull()).select("gkg_id").distinct()
    failed = (
        replies.join(ok_ids, "gkg_id", "left_anti")
        .groupBy("gkg_id")
        .agg(F.max_by("call_id", F.struct(F.col("requested_at"), (-F.col("call_id")).alias("n"))).alias("call_id"))
        .select("gkg_id", F.lit("call_failed").alias("outcome"), "call_id")
    )
    return chosen.unionByName(failed)


def rejected(outcomes: DataFrame) -> DataFrame:
    """Those outcomes that yield no triples for a fault, with stage 'reply' and the reason."""
    bad = outcomes.filter(F.col("outcome").isin("call_failed", "not_array", "bad_element", "invalid_json"))
    return bad.select("gkg_id", F.lit("reply").alias("stage"), F.col("outcome").alias("reason"), "call_id")


def reply_rejects(replies: DataFrame) -> DataFrame:
    """Articles that yield no triples for a fault, with the reason."""
    return rejected(reply_outcomes(replies))


def chosen_rejects(ch: DataFrame) -> DataFrame:
    """(gkg_id, reason, call_id) of chosen replies that cannot be parsed."""
    return ch.withColumn("reason", reply_status(F.col("reply"))).filter(
        F.col("reason").isin("not_array", "bad_element", "invalid_json")).select("gkg_id", "reason", "call_id")


def gazetteer_by_name(gazetteer: DataFrame) -> DataFrame:
    """One row per place-name key: the place with the lowest id."""
    g = gazetteer.withColumn("name_key", place_name_key(F.col("name")))
    best = g.groupBy("name_key").agg(
        F.min(F.struct("place_id", "latitude", "longitude", "country_code")).alias("p")
    )
    return best.select(
        "name_key",
        F.col("p.place_id").alias("place_id"),
        F.col("p.latitude").alias("g_lat"),
        F.col("p.longitude").alias("g_lon"),
        F.col("p.country_code").alias("g_cc"),
    )


def clean_country(cc) -> F.Column:
    c = F.upper(strip_ws(cc))
    return F.when(c.rlike("^[A-Z]{2}$"), c)


def ground_locations(triples: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fill missing coordinates (as a pair) and country from the gazetteer by place name.

    Present values are never overwritten; the country code is cleaned to two letters A-Z.
    Each input row is kept once (the gazetteer side is unique per name key).
    """
    g = gazetteer_by_name(gazetteer)
    # Name keys are computed once per distinct place text, not once per triple.
    names = triples.select("location_context").filter(F.col("location_context").isNotNull()).distinct()
    keyed = names.withColumn("name_key", place_name_key(F.col("location_context"))).join(g, "name_key").drop(
        "name_key")
    j = triples.join(keyed, "location_context", "left")
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    cc = clean_country(F.col("country_code"))
    return (
        j.withColumn("latitude_f", F.when(missing, F.col("g_lat")).otherwise(F.col("latitude")))
        .withColumn("longitude_f", F.when(missing, F.col("g_lon")).otherwise(F.col("longitude")))
        .withColumn("country_code", F.coalesce(cc, F.col("g_cc")))
        .drop("latitude", "longitude", "g_lat", "g_lon", "g_cc")
        .withColumnRenamed("latitude_f", "latitude")
        .withColumnRenamed("longitude_f", "longitude")
    )


def articles_with_text(pages: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    return pages.filter(F.col("n_chars") >= min_chars).select("url").distinct()


def grounded(df: DataFrame) -> DataFrame:
    """Keep triples with coordinates in range, a country and a time; null entities survive."""
    return df.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("country_code").isNotNull() & F.col("event_timestamp").isNotNull()
        & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    )


TRIPLE_COLUMNS = [
    "subject_entity", "subject_type", "relationship", "object_entity", "object_type", "location_context",
    "latitude", "longitude", "country_code", "article_id", "article_url", "event_timestamp", "triple_pos",
]


def extract_graph(parsed: DataFrame, pages: DataFrame, gazetteer: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Clean grounded triples of articles whose reply URL has page text of at least ``min_chars``."""
    with_text = parsed.join(articles_with_text(pages, min_chars), "url", "left_semi")
    g = ground_locations(with_text, gazetteer)
    g = g.withColumn("subject_entity", normalize_entity(F.col("subject_entity"))).withColumn(
        "object_entity", normalize_entity(F.col("object_entity"))
    )
    g = grounded(g)
    return g.select(
        *[c for c in TRIPLE_COLUMNS[:9]],
        F.col("gkg_id").alias("article_id"),
        F.col("url").alias("article_url"),
        "event_timestamp",
        "triple_pos",
    )


def entity_vocabulary(parsed: DataFrame) -> DataFrame:
    """Distinct normalized entities with their subject and object counts and article count."""
    s = parsed.select(normalize_entity(F.col("subject_entity")).alias("entity"), "gkg_id",
                      F.lit(1).alias("as_s"), F.lit(0).alias("as_o"))
    o = parsed.select(normalize_entity(F.col("object_entity")).alias("entity"), "gkg_id",
                      F.lit(0).alias("as_s"), F.lit(1).alias("as_o"))
    u = s.unionByName(o).filter(F.col("entity").isNotNull())
    return u.groupBy("entity").agg(
        F.sum("as_s").cast("long").alias("as_subject"),
        F.sum("as_o").cast("long").alias("as_object"),
        F.count_distinct("gkg_id").alias("n_articles"),
    )
