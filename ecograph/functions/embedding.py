"""The deterministic stand-in text embedder and vector similarity, as native expressions.

The stand-in hashes word tokens into a 64-long vector. It lets the embedding and
search jobs run without a model service; it matches words, not meaning. A real
model plugs in through ``ecograph.operators.models.embed_with_model``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 64
# Tokens: maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.regexp_replace(text, r"(?U)\s", "") == "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def hashed_embedding(text: Column) -> Column:
    """Unit-length 64-vector of the lower-cased text's tokens; [] for blank or token-free text.

    Each token's UTF-8 SHA-256 digest picks component (first 8 bytes, big-endian, mod 64)
    and sign (+1 when byte 9 is even, else -1).
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    # mod 64 of the first eight bytes depends only on byte 8 (hex digits 15-16).
    parts = F.transform(tokens, lambda t: let(F.sha2(t, 256), lambda h: F.struct(
        F.pmod(F.conv(F.substring(h, 15, 2), 16, 10).cast("int"), F.lit(DIM)).alias("i"),
        F.when(F.pmod(F.conv(F.substring(h, 17, 2), 16, 10).cast("int"), F.lit(2)) == 0, F.lit(1.0))
        .otherwise(F.lit(-1.0)).alias("s"),
    )))
    empty = F.array().cast("array<double>")

    def from_parts(p):
        vec = F.transform(
            F.sequence(F.lit(0), F.lit(DIM - 1)),
            lambda i: F.aggregate(p, F.lit(0.0), lambda acc, x: acc + F.when(x["i"] == i, x["s"]).otherwise(F.lit(0.0))),
        )
        return let(vec, lambda v: let(F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, e: acc + e * e)),
                                      lambda n: F.when(n == 0, empty).otherwise(F.transform(v, lambda e: e / n))))

    return F.when(is_blank(text), empty).otherwise(let(parts, from_parts))


def usable(vec: Column) -> Column:
    """A vector takes part in scoring when it is non-empty and not all zeros."""
    return vec.isNotNull() & (F.size(vec) > 0) & F.exists(vec, lambda v: v != 0)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either vector is unusable; error on a length mismatch."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v * v))
    mismatch = F.raise_error(F.lit("embedding length mismatch"))
    return (
        F.when(~usable(a) | ~usable(b), F.lit(None).cast("double"))
        .when(F.size(a) != F.size(b), mismatch.cast("double"))
        .otherwise(dot / (na * nb))
    )
