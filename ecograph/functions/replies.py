"""Expressions that clean and parse a language model's reply into triples.

A usable reply, after trimming and removing Markdown fences, begins with a complete
JSON array whose elements are all objects. The bare tokens NaN, Infinity and
-Infinity are accepted as values and text after the array is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecograph.functions.text import strip_ws

# The nine keys of an extracted triple, as the extraction prompt names them.
TRIPLE_KEYS = [
    "subject_entity", "subject_type", "relationship", "object_entity", "object_type",
    "location_context", "latitude", "longitude", "country_code",
]

_ELEMENT_SCHEMA = "struct<" + ",".join(f"`{k}`:string" for k in TRIPLE_KEYS) + ">"
_JSON_OPTS = {"allowNonNumericNumbers": "true"}

# A string holding a plain decimal number.
_DECIMAL = r"^(?U)\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_reply(reply: Column) -> Column:
    """Trim, remove every ```json, then every ```, and trim again."""
    s = strip_ws(reply)
    s = F.replace(s, F.lit("```json"), F.lit(""))
    s = F.replace(s, F.lit("```"), F.lit(""))
    return strip_ws(s)


def reply_elements(cleaned: Column) -> Column:
    """Raw JSON text of each top-level array element; null unless the text starts with a complete array."""
    arr = F.from_json(cleaned, "array<string>", _JSON_OPTS)
    return F.when(cleaned.startswith("["), arr)


def _element_kinds(cleaned: Column) -> Column:
    kinds = F.from_json(cleaned, "array<variant>", _JSON_OPTS)
    return F.transform(kinds, lambda v: F.schema_of_variant(v))


def all_elements_objects(cleaned: Column, elements: Column) -> Column:
    """True when every element of the array is a JSON object."""
    by_text = F.forall(elements, lambda e: e.isNotNull() & e.startswith("{"))

    def by_kind(kinds):
        objects = F.forall(kinds, lambda k: F.coalesce(k.startswith("OBJECT"), F.lit(False)))
        return F.when(kinds.isNull(), by_text).otherwise(by_text & objects)

    return _let(_element_kinds(cleaned), by_kind)


def is_json_object(cleaned: Column) -> Column:
    """True when the text is a complete JSON object (trailing text ignored)."""
    keys = F.json_object_keys(cleaned)
    return F.coalesce(cleaned.startswith("{") & keys.isNotNull(), F.lit(False))


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def status_of_cleaned(cleaned: Column, elements: Column) -> Column:
    """'ok', 'empty', 'not_array', 'bad_element' or 'invalid_json' of a cleaned reply and its elements."""
    return (
        F.when(elements.isNull() & is_json_object(cleaned), F.lit("not_array"))
        .when(elements.isNull(), F.lit("invalid_json"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .when(~all_elements_objects(cleaned, elements), F.lit("bad_element"))
        .otherwise(F.lit("ok"))
    )


def reply_status(reply: Column) -> Column:
    """'ok', 'empty', 'not_array', 'bad_element' or 'invalid_json' for a non-null reply."""
    return _let(clean_reply(reply), lambda c: _let(reply_elements(c), lambda e: status_of_cleaned(c, e)))


def parse_element(element: Column) -> Column:
    """Struct of the nine keys read as text by exact name; missing keys are null."""
    return F.from_json(element, _ELEMENT_SCHEMA, _JSON_OPTS)


def coordinate(text: Column) -> Column:
    """A finite number or a string holding a decimal number; anything else is null."""
    value = F.when(text.rlike(_DECIMAL), strip_ws(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
