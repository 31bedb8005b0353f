"""String expressions: LIKE containment, HTML to text, entity and place-name normalization, URL hosts."""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Unicode-aware whitespace runs (Spark's trim only removes spaces).
WS = r"(?U)\s+"
# The characters that it matches.
WS_CHARS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def like_contains(col: Column, fragment: str) -> Column:
    """Case-sensitive substring test in which ``_`` matches any one character (SQL LIKE)."""
    escaped = fragment.replace("\\", "\\\\").replace("%", "\\%")
    # Most texts lack the longest plain part, and a plain search tells that far sooner than the pattern does.
    return col.contains(max(fragment.split("_"), key=len)) & col.like(f"%{escaped}%")


def any_like_contains(col: Column, fragments: list[str]) -> Column:
    if not fragments:
        raise ValueError("the theme list must not be empty")
    return functools.reduce(lambda a, b: a | b, [like_contains(col, f) for f in fragments])


def collapse_ws(col: Column) -> Column:
    """Turn every run of Unicode whitespace into one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WS, " "))


def strip_ws(col: Column) -> Column:
    """Trim Unicode whitespace at both ends, like Python's ``str.strip``."""
    return F.btrim(col, F.lit(WS_CHARS))


# Tags whose boundaries separate words on a rendered page.
BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|details|dialog|div|dl|dt|fieldset|figcaption|figure|"
    "footer|form|h1|h2|h3|h4|h5|h6|head|header|hgroup|hr|html|li|main|nav|ol|p|pre|section|table|"
    "tbody|td|tfoot|th|thead|title|tr|ul"
)

# Named entities decoded in page text, with their characters; &amp; is decoded last.
NAMED_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&nbsp;", "\u00a0"),
    ("&copy;", "©"),
]


def _decode_numeric_entities(col: Column) -> Column:
    """Replace each &#NNN; / &#xHH; with its character, using only native expressions."""
    matches = F.array_distinct(F.regexp_extract_all(col, F.lit(r"&#([xX][0-9a-fA-F]{1,6}|[0-9]{1,7});"), 0))

    def code_point(m):
        body = F.regexp_extract(m, r"&#([xX]?)([0-9a-fA-F]+);", 2)
        is_hex = F.regexp_extract(m, r"&#([xX]?)", 1) != ""
        return F.when(is_hex, F.conv(body, 16, 10).cast("long")).otherwise(body.cast("long"))

    def decoded(m):
        cp = code_point(m)
        ok = cp.between(1, 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
        return F.when(ok, F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")).otherwise(m)

    return F.aggregate(matches, col, lambda acc, m: F.replace(acc, m, decoded(m)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def html_to_text(html: Column) -> Column:
    """Main body text of a page.

    Scripts, styles and comments are removed first. If the page has an ``<article>``
    element, the inside of the first one is kept (to its closing tag, else to the end);
    otherwise the body without nav, header, footer and aside. Block-tag boundaries and
    ``<br>`` become whitespace, other tags are removed, entities are decoded (``&amp;``
    last) and whitespace runs collapse to one space. Each intermediate string is
    computed once (bound as a lambda variable).
    """
    s0 = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>", "")
    s0 = F.regexp_replace(s0, r"(?is)<style\b.*?</style\s*>", "")
    s0 = F.regexp_replace(s0, r"(?s)<!--.*?-->", "")

    def main_part(s):
        article = F.regexp_extract(s, r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|\z)", 1)
        body = F.when(
            s.rlike(r"(?i)<body\b"),
            F.regexp_extract(s, r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|\z)", 1),
        ).otherwise(s)
        body = F.regexp_replace(body, r"(?is)<(nav|header|footer|aside)\b[^>]*>.*?</\1\s*>", "")
        return F.when(s.rlike(r"(?i)<article\b"), article).otherwise(body)

    def to_text(s):
        t = F.regexp_replace(s, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", " ")
        t = F.regexp_replace(t, r"<[^>]*>", "")
        for ent, ch in NAMED_ENTITIES:
            t = F.replace(t, F.lit(ent), F.lit(ch))
        return t

    def finish(t):
        return collapse_ws(F.replace(_decode_numeric_entities(t), F.lit("&amp;"), F.lit("&")))

    return _let(s0, lambda s: _let(to_text(_let(main_part(s), lambda m: m)), finish))


# Grammatical articles dropped from entity names.
ENTITY_STOPWORDS = ["a", "an", "the"]


def normalize_entity(col: Column) -> Column:
    """Lower-case, drop whitespace-separated 'a', 'an' and 'the', collapse whitespace; empty -> null."""
    words = F.split(strip_ws(F.lower(col)), WS)
    kept = F.filter(words, lambda w: (w != "") & ~w.isin(*ENTITY_STOPWORDS))
    out = F.array_join(kept, " ")
    return F.when(col.isNull() | (out == ""), F.lit(None).cast("string")).otherwise(out)


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization (Spark has no native equivalent)."""
    return s.str.normalize("NFC")


# Keeps Spark from filtering on the result early, which would call Python for every row instead of each distinct name.
nfc = nfc.asNondeterministic()


def place_name_key(col: Column) -> Column:
    """Join key for place names: NFC, lower-cased, trimmed, whitespace runs made one space."""
    return collapse_ws(F.lower(nfc(col)))


def url_key(url: Column) -> Column:
    """Trimmed URL with scheme and host lower-cased; the path keeps its case."""
    t = strip_ws(url)
    m = r"^([A-Za-z][A-Za-z0-9+.-]*://)([^/]*)(.*)$"
    return F.when(
        t.rlike(m),
        F.concat(F.lower(F.regexp_extract(t, m, 1)), F.lower(F.regexp_extract(t, m, 2)), F.regexp_extract(t, m, 3)),
    ).otherwise(t)


def is_http_url(url: Column) -> Column:
    return F.coalesce(strip_ws(url).rlike(r"^(?i)https?://"), F.lit(False))


def url_host(url: Column) -> Column:
    """Host of an http(s) URL: between '//' and the next '/', lower-cased, leading 'www.' removed."""
    t = strip_ws(url)
    host = F.lower(F.regexp_extract(t, r"^(?i)https?://([^/]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(is_http_url(url), host)
