"""Find personal data in texts: known formats first, then identifiers that stand where known ones do.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format. They seed a search for others: the
words next to them are patterns, a pattern is trusted as far as known identifiers fill its place, and tokens that trusted
patterns surround become known in turn. Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecograph.llm.storage import written

# Formats by kind. Guards before the first character and possessive repeats keep the search linear in very long tokens
# without changing what is found.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A token with a digit, as the white space and signs replaced below separate them.
IDENTIFIER = r"(?<![^ ])(?=[^ 0-9]*+[0-9])[^ ]++"
SEPARATORS = "\t\n\x0b\f\r=:;,\"'<>()[]{}|"

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:string,start:bigint,end:bigint>"


def _matches(text: Column, pattern: str, may_match: Column) -> Column:
    """All matches as (value, start, end, before, after) in code points, with the text up to the neighbouring matches."""
    found = F.when(may_match, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array())
    between = F.when(may_match, F.split(text, pattern, -1)).otherwise(F.array())
    both = F.struct(found.alias("found"), between.alias("between"))

    def located(parts):
        def one(value, i):
            start = F.aggregate(F.slice(parts["between"], 1, i + 1), F.lit(0).cast("bigint"), lambda n, x: n + F.length(x))
            start = F.aggregate(F.slice(parts["found"], 1, i), start, lambda n, x: n + F.length(x))
            return F.struct(value.alias("value"), start.alias("start"), (start + F.length(value)).alias("end"),
                            F.get(parts["between"], i).alias("before"), F.get(parts["between"], i + 1).alias("after"))

        return F.transform(parts["found"], one)

    return F.element_at(F.transform(F.array(both), located), 1)  # binds both lists once


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others, doubling every second one from the right."""
    def add(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_formats(text: Column) -> Column:
    """Spans of all known formats, by kind and then start. Matches of one kind never overlap."""
    has_digit = text.rlike("[0-9]")
    checks = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        "ip": (IP, has_digit, lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255)),
        "card": (CARD, has_digit, lambda v: F.length(_digits(v)).between(13, 19) & _passes_luhn(_digits(v))),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15)),
    }

    def spans(kind):
        pattern, may_match, valid = checks[kind]
        good = F.filter(_matches(text, pattern, may_match), lambda m: valid(m["value"]))
        return F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                    m["end"].alias("end")))

    return F.concat(*map(spans, KINDS)).cast(f"array<{SPAN}>")


def _words(text: Column) -> Column:
    """The text in lower case with every separator as a space, so that positions stay."""
    return F.translate(F.lower(text), SEPARATORS, " " * len(SEPARATORS))


def _places(text: Column, spans: Column) -> Column:
    """Identifier-like tokens with the words around them, and whether a known span covers them."""
    plain = F.translate(text, SEPARATORS, " " * len(SEPARATORS))

    def place(m):
        covered = F.exists(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return F.struct(
            F.lower(m["value"]).alias("value"), m["start"].alias("start"), m["end"].alias("end"), covered.alias("known"),
            F.lower(F.substring_index(F.rtrim(m["before"]), " ", -1)).alias("left"),
            F.lower(F.substring_index(F.ltrim(m["after"]), " ", 1)).alias("right"))

    return F.transform(_matches(plain, IDENTIFIER, text.rlike("[0-9]")), place)


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", rounds: int = 3,
                       trust: float = 0.8, min_digits: int = 4) -> DataFrame:
    """Per document the id column and ``spans``: (kind, start, end) in code points, end exclusive.

    Spans of known formats come first by kind and start, then ``other`` ones: tokens of at least ``min_digits`` digits
    that patterns vouch for with at least ``trust``. A pattern is the word before or after a token. Its score is the
    share of all its occurrences in the corpus that stand next to known identifiers, lowered where there are few; a
    token's score is the chance that any of its patterns is right. ``rounds`` times, each follows from the other.

    Each row is a document, also if ids repeat or are null; a null text has no spans. Only tokens with digits and counts
    by word are shuffled, never texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    seen = texts.select("id", "text", known_formats(F.col("text")).alias("spans"))
    seen = seen.select("id", "spans", _places(F.col("text"), F.col("spans")).alias("places"))
    seen = written(seen.withColumn("row", F.monotonically_increasing_id()), "identifiers")  # numbers stay once stored

    places = seen.select("row", F.explode("places").alias("p")).select("row", "p.*")
    sides = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.xxhash64("left").alias("word")),
                              F.struct(F.lit("after").alias("side"), F.xxhash64("right").alias("word"))))
    beside = places.where("left != '' or right != ''").select("value", "known", sides.alias("c"))
    edges = written(beside.groupBy("value", "c.side", "c.word").agg(
        F.count("*").alias("times"), F.max("known").alias("known")), "patterns")
    words = texts.select(F.explode(F.split(_words(F.col("text")), " ")).alias("w")).where("w != ''")
    # Stored before the join: Spark would otherwise join, and so shuffle, every single word before it counts them.
    totals = written(words.groupBy(F.xxhash64("w").alias("word")).agg(F.count("*").alias("total")), "all-word-counts")
    totals = written(totals.join(edges.select("word").distinct(), "word", "left_semi"), "word-counts")

    scores = edges.groupBy("value").agg(F.max("known").cast("double").alias("score"))
    seeds = scores.select("value", F.col("score").alias("seed"))
    for _ in range(rounds):
        filled = edges.join(scores, "value").groupBy("side", "word").agg(
            F.sum(F.col("score") * F.col("times")).alias("right_ones"))
        patterns = filled.join(totals, "word").select(
            "side", "word", F.least(F.col("right_ones") / (F.col("total") + 1), F.lit(0.999)).alias("sure"))
        scores = edges.join(patterns, ["side", "word"]).groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("sure"))))).alias("score"))
        scores = written(scores.join(seeds, "value").select("value", F.greatest("score", "seed").alias("score")), "scores")

    trusted = scores.where(F.col("score") >= trust).select("value")
    more = places.where(~F.col("known") & (F.length(_digits(F.col("value"))) >= min_digits))
    more = more.join(trusted, "value", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(F.lit("other").alias("kind"), "start", "end"))).cast(f"array<{SPAN}>").alias("more"))
    return seen.select("id", "spans", "row").join(more, "row", "left").select(
        F.col("id").alias(id_col), F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))).alias("spans"))
