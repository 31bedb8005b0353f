"""Land-cover class expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecograph.sources.schemas import CLASS_NAMES

NO_IMAGE = "no_image"
NO_DATA = "no_data"


def dominant_class(means: dict[str, Column]) -> Column:
    """Class with the highest mean after rounding to nine decimals; nulls ignored;
    ties go to the alphabetically first name; null when every mean is null."""
    cands = F.array(*[
        F.struct((-F.round(means[name], 9)).alias("neg"), F.lit(name).alias("name"))
        for name in CLASS_NAMES
    ])
    best = F.array_min(F.filter(cands, lambda c: c["neg"].isNotNull() & ~F.isnan(c["neg"])))
    return best["name"]


def label_name(label: Column) -> Column:
    """Class name of a label value 0-8; null stays null."""
    return F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), label.cast("int") + 1)


def label_name_safe(label: Column) -> Column:
    return F.when(label.between(0, len(CLASS_NAMES) - 1), label_name(label))
