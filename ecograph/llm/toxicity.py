"""Score texts for toxicity with a linear classifier that weak supervision trains.

Many simple voters look at a sample of texts: short lexicons, writing patterns, words and word beginnings that labelled
texts single out, and the annotators' labels themselves. A generative model estimates how often each voter fires on toxic
and on clean texts and which voters say the same thing twice. Its posterior labels train the classifier, which then scores
every text by its words alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecograph.llm.storage import written

WORD = re.compile(r"\w+")

# Common insults by language; a text that holds one gets the vote of that lexicon.
LEXICONS = {
    "en": {"idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "bastard"},
    "de": {"idiot", "dumm", "dummkopf", "abschaum", "arschloch", "versager", "wertlos", "erbärmlich", "trottel"},
    "es": {"idiota", "imbécil", "estúpido", "estúpida", "basura", "escoria", "inútil", "patético", "asqueroso"},
    "fr": {"idiot", "imbécile", "stupide", "connard", "ordure", "minable", "pathétique", "dégoûtant", "crétin"},
}
# Ways of writing that may go with abuse; the label model finds out whether they do.
PATTERNS = {
    "shouting": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){5}"),
    "exclaiming": re.compile(r"[!?]{3}"),
    "masked word": re.compile(r"\b\w+[*#@$%]{2,}\w*"),
    "threat": re.compile(r"\b(?:kill|hurt|destroy) (?:you|yourself)\b", re.IGNORECASE),
}


class Model(NamedTuple):
    """Weights by word or word beginning, and the constant."""

    weights: dict[str, float]
    intercept: float


def features(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the first three and four letters of longer ones with a dash."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:4]}-" for w in words if len(w) > 4} | {f"{w[:3]}-" for w in words if len(w) > 4}


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, for votes (texts x voters, true where one fires) and first guesses.

    Expectation maximisation over each voter's rates on toxic and on clean texts. Voters that correlate beyond what the
    label explains share their weight, so that saying a thing many times does not make it more certain.
    """
    fired, guess = votes.astype("f8"), np.clip(start.astype("f8"), 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip(guess.mean(), 1e-4, 1 - 1e-4)
        on_toxic = (guess @ fired + 0.1) / (guess.sum() + 1)
        on_clean = ((1 - guess) @ fired + 0.01) / ((1 - guess).sum() + 1)
        rest = fired - guess[:, None] * on_toxic - (1 - guess)[:, None] * on_clean
        scale = np.sqrt((rest * rest).sum(0)) + 1e-9
        shared = np.clip((rest / scale).T @ (rest / scale), 0, 1)
        shared[shared < 0.1] = 0
        np.fill_diagonal(shared, 1)
        share = 1 / shared.sum(0)
        on, off = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        logit = np.log(prior / (1 - prior)) + fired @ (on * share) + (1 - fired) @ (off * share)
        guess = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return guess


def _telling(sample: DataFrame, toxic: Column, count: int, for_toxic: bool = False) -> list[str]:
    """The ``count`` features that tell most whether a text is toxic, going by ``toxic`` (0 to 1) for each text."""
    total = sample.agg(F.sum(toxic), F.count("*")).first()
    found = sample.select(F.explode("features").alias("feature"), toxic.alias("toxic"))
    found = found.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("n > 1")
    on_toxic = (F.col("toxic") + 0.5) / (total[0] + 1)
    on_clean = (F.col("n") - F.col("toxic") + 0.5) / (total[1] - total[0] + 1)
    tells = F.abs(on_toxic - on_clean) * F.abs(F.log(on_toxic / on_clean))
    found = found.where(on_toxic > on_clean) if for_toxic else found
    return [r[0] for r in found.orderBy(tells.desc(), "feature").limit(count).select("feature").collect()]


def fit(docs: DataFrame, labels: DataFrame, may_learn: Column, text_col: str = "text", id_col: str = "doc_id",
        label_col: str = "toxic", sample_rows: int = 12_000, n_voters: int = 80, n_features: int = 2000) -> Model:
    """Train on at most ``sample_rows`` labelled texts, chosen by a hash of their id among rows with ``may_learn``.

    ``may_learn`` is a condition on the id column. Without labelled texts the model scores by the lexicons alone. The
    driver holds the sample's votes and the chosen words, never its texts.
    """
    spark = docs.sparkSession
    chosen = labels.where(may_learn & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = chosen.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    @F.udf("struct<features:array<string>,votes:array<boolean>>")
    def look(text):
        own = features(text)
        return sorted(own), [*(not own.isdisjoint(w) for w in LEXICONS.values()),
                             *(p.search(text or "") is not None for p in PATTERNS.values())]

    # The sample's size is bounded above, so it may be sent to every task.
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", look("text").alias("seen"))
    sample = written(sample.select("id", "label", "seen.*"), "labelled-sample")
    if sample.select("label").distinct().count() < 2:
        return Model({w: 4.0 for words in LEXICONS.values() for w in words}, -2.0)

    voters = _telling(sample, F.col("label"), n_voters, for_toxic=True)

    @F.udf("array<boolean>")
    def word_votes(own):
        own = set(own)
        return [v in own for v in voters]

    votes = sample.select("id", "label", F.concat("votes", word_votes("features"), F.array(F.col("label") > 0)))
    votes = votes.toDF("id", "label", "votes").toPandas()
    posterior = label_posteriors(np.stack(votes["votes"]).astype(bool), votes["label"].to_numpy("f8"))
    guesses = spark.createDataFrame(list(zip(votes["id"].tolist(), posterior.tolist(), strict=True)), ["id", "toxic"])
    sample = sample.join(F.broadcast(guesses.groupBy("id").agg(F.max("toxic").alias("toxic"))), "id")

    kept = _telling(sample, F.col("toxic"), n_features)
    number = {f: i for i, f in enumerate(kept)}

    @F.udf(VectorUDT())
    def vector(own):
        return Vectors.sparse(len(kept), sorted((number[f], 1.0) for f in own if f in number))

    # Each text counts as toxic and as clean, weighted by how likely it is either.
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
                               F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight"))))
    points = sample.select(vector("features").alias("features"), either.alias("e")).select("features", "e.*")
    points = written(points.where("weight > 0.01"), "weak-labels")
    trained = LogisticRegression(weightCol="weight", regParam=2e-4, elasticNetParam=0.9, standardization=False,
                                 maxIter=100).fit(points)
    weights = trained.coefficients.toArray()
    return Model({f: float(w) for f, w in zip(kept, weights, strict=True) if w}, float(trained.intercept))


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for texts likelier to be toxic) and ``predicted`` (1 from ``threshold``).

    Each row is scored by its whole text alone, in place; a null text scores as an empty one. Input columns of these
    names are replaced.
    """
    weights, intercept = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([sum(weights.get(f, 0.0) for f in features(t)) for t in texts], "f8")
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

    scored = docs.withColumn("score", score(F.col(text_col).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
