"""User-supplied models run as distributed batch inference.

A model is given as a picklable factory returning a batch callable; the factory runs
once per task (not per row) and the callable receives lists of texts. Cheap checks
(blank text, length) are applied before rows reach Python, and inputs are
de-duplicated by the callers so each distinct text is sent once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecograph.functions.embedding import is_blank
from ecograph.functions.replies import clean_reply, reply_elements


def embed_with_model(df: DataFrame, text_col: str, model_factory: Callable, batch_size: int = 250) -> DataFrame:
    """Add ``embedding``: the model's vector for non-blank text, [] for blank text (no model call).

    ``model_factory()`` returns ``embed(list[str]) -> list[list[float]]``; it is called
    with at most ``batch_size`` texts at a time.
    """
    schema = T.StructType(df.schema.fields + [T.StructField("embedding", T.ArrayType(T.DoubleType()))])
    blank = df.filter(is_blank(F.col(text_col))).withColumn("embedding", F.array().cast("array<double>"))
    todo = df.filter(~is_blank(F.col(text_col)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embed = model_factory()
        for pdf in batches:
            texts = pdf[text_col].tolist()
            vecs: list = []
            for i in range(0, len(texts), batch_size):
                vecs.extend([list(map(float, v)) for v in embed(texts[i:i + batch_size])])
            yield pdf.assign(embedding=vecs)

    return todo.mapInPandas(run, schema).unionByName(blank)


REPLY_SCHEMA = T.StructType([
    T.StructField("gkg_id", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


def generate_replies(prompts: DataFrame, model_factory: Callable, batch_size: int = 8) -> DataFrame:
    """Run a text model once per prompt row (gkg_id, part, prompt) -> (gkg_id, part, reply, error).

    Prompts go to the model in groups. If a group fails, its prompts are tried one by one, so a bad one fails alone,
    with a null reply and the whole error text. Store the replies before using them: a real model may answer
    differently if Spark recomputes a stage.
    """
    def run(rows: Iterator[Row]) -> Iterator[tuple]:
        generate = model_factory()

        def answers(chunk: list[str]) -> list[tuple]:
            try:
                return [(reply, None) for reply in generate(chunk)]
            except Exception as e:  # a failed call is data, not a job failure
                if len(chunk) == 1:
                    return [(None, f"{type(e).__name__}: {e}")]
                return [answer for prompt in chunk for answer in answers([prompt])]

        for group in batched(rows, batch_size):
            for row, answer in zip(group, answers([row.prompt for row in group]), strict=True):
                yield row.gkg_id, row.part, *answer

    # Rows come to Python a few at a time. Prompts are long, and a DataFrame of thousands would fill a worker's memory.
    replies = prompts.select("gkg_id", "part", "prompt").rdd.mapPartitions(run)
    return prompts.sparkSession.createDataFrame(replies, REPLY_SCHEMA, verifySchema=False)


# What the model is told before each piece of text. The reply parser reads these keys; everything else is optional.
TASK = (
    "You turn news into a knowledge graph. Answer with JSON only: a list with one object for each stated fact.\n"
    'Example: [{"subject_entity": "river", "subject_type": "water body", "relationship": "flooded", '
    '"object_entity": "village", "object_type": "settlement", "location_context": "Example Town", '
    '"latitude": 27.7, "longitude": 85.3, "country_code": "NP"}]\n'
    "Write null for what the text leaves open, and [] if it states no fact.\n\n"
)


def build_prompts(articles: DataFrame, min_chars: int = 100, piece_chars: int = 8000, overlap: int = 500) -> DataFrame:
    """(gkg_id, part, prompt) for articles with at least ``min_chars`` of text.

    A text longer than ``piece_chars`` goes in several parts, each beginning with the last ``overlap`` characters of
    the part before, so that no sentence is lost at a border.
    """
    ok = articles.filter(F.length("text") >= min_chars)
    steps = F.greatest(F.lit(1), F.ceil((F.length("text") - overlap) / F.lit(piece_chars - overlap))).cast("int")
    parts = ok.select("gkg_id", "text", F.explode(F.sequence(F.lit(0), steps - 1)).alias("part"))
    piece = F.substring("text", F.col("part") * (piece_chars - overlap) + 1, F.lit(piece_chars))
    return parts.select("gkg_id", "part", F.concat(F.lit(TASK), piece).alias("prompt"))


def article_replies(articles: DataFrame, model_factory: Callable, requested_at: dt.datetime) -> DataFrame:
    """Replies of a model to whole articles (gkg_id, url, event_timestamp, text), in the columns of logged replies.

    The facts found in an article's parts are merged into one list, each once. If any part fails, the whole article
    counts as failed, so that it is tried again rather than stored in part.
    """
    answers = generate_replies(build_prompts(articles), model_factory).checkpoint()
    facts = F.transform("parts", lambda p: reply_elements(clean_reply(p["reply"])))
    whole = answers.groupBy("gkg_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "reply"))).alias("parts"), F.max("error").alias("error"))
    merged = F.concat(F.lit("["), F.array_join(F.array_distinct(F.flatten(facts)), ","), F.lit("]"))
    # One part that is no list makes the whole reply unusable, as it would for a short article.
    one = F.when(F.size("parts") == 1, F.col("parts")[0]["reply"]).otherwise(F.coalesce(merged, F.lit("")))
    return articles.select("gkg_id", "url", "event_timestamp").join(whole, "gkg_id").select(
        F.xxhash64("gkg_id", F.lit(str(requested_at))).alias("call_id"), "gkg_id", "url", "event_timestamp", F.lit("caller").alias("model"),
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
        F.when(F.col("error").isNull(), one).alias("reply"), "error")


def lexicon_extractor_factory(relations: dict[str, str] | None = None) -> Callable:
    """A deterministic stand-in extractor: finds 'The X <verb> the Y near Z.' sentences.

    It matches words, not meaning; it exists so the extraction flow runs offline.
    """
    import json
    import re

    pattern = re.compile(r"The ([\w ]+?) (\w+) (?:the |water from the )?([\w ]+?) near ([\w ]+?)\.")

    def factory():
        def generate(prompts: list[str]) -> list[str]:
            out = []
            for p in prompts:
                triples = [
                    {"subject_entity": s.lower(), "subject_type": None, "relationship": r,
                     "object_entity": o.lower(), "object_type": None, "location_context": z,
                     "latitude": None, "longitude": None, "country_code": None}
                    for s, r, o, z in pattern.findall(p)
                ]
                out.append(json.dumps(triples))
            return out
        return generate

    return factory


def hashed_embedder_factory() -> Callable:
    """Python twin of the native stand-in embedder, for plugging into ``embed_with_model``."""
    import hashlib
    import math

    import regex

    tok = regex.compile(r"[\p{L}\p{N}]+")

    def factory():
        def embed(texts: list[str]) -> list[list[float]]:
            out = []
            for t in texts:
                v = [0.0] * 64
                for w in tok.findall(t.lower()):
                    d = hashlib.sha256(w.encode("utf-8")).digest()
                    v[int.from_bytes(d[:8], "big") % 64] += 1.0 if d[8] % 2 == 0 else -1.0
                n = math.sqrt(sum(x * x for x in v))
                out.append([x / n for x in v] if n > 0 else [])
            return out
        return embed

    return factory
