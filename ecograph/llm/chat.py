"""Turn conversations into training examples that teach one reply each.

Every assistant turn becomes an example of its own: all turns before it are context, and only that reply is trained.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    r"""``text`` without control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """``role`` on one line, without control strings."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening, its escaped text and its closing."""
    return f"{START}{escape_role(role)}\n", escape(text), f"{END}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that were formatted, as they were before escaping."""
    for role, text in TURN.findall(formatted):
        yield unescape_role(role), unescape(text)


def _examples(rows: Iterable[tuple], trained_role: str) -> Iterator[tuple]:
    """(conversation, example, text, loss start, loss end, last) for rows (conversation, role, text) in order."""
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        context, number, held = "", 0, None
        for _, role, text in turns:
            opening, body, closing = format_turn(role or "", text or "")
            start = len(context) + len(opening)
            context += opening + body + closing
            if role == trained_role:
                if held:
                    yield (*held, False)
                held, number = (conv, number, context, start, start + len(body)), number + 1
        if held and len(held[2]) == len(context):
            yield (*held, True)
        else:
            if held:
                yield (*held, False)
            yield conv, number, context, None, None, True


def chat_examples(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One training example per turn of ``trained_role``, with all turns before it as context.

    Returns the id column, ``example`` (from 0), ``text`` (the formatted turns up to the reply), ``loss_start`` and
    ``loss_end`` (code points of the reply in it, the only part to train on) and ``last``. Turns after the last reply,
    or a conversation without one, give a last example whose loss range is null, so no turn is lost.

    Null roles and texts count as empty, null ids as one conversation. Repeated turn numbers are ordered by role and
    text, and null ones come first. Each example repeats its context, so the output grows with the square of a
    conversation's length, while a task holds one conversation's text at a time.
    """
    columns = F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), \
        F.col(text_col).alias("text")
    ordered = conversations.select(*columns).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    names = ["id", "example", "text", "loss_start", "loss_end", "last"]
    id_type = conversations.schema[id_col].dataType

    def expand(batches):
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")),
                                                    strict=True))
        ready, size = [], 0
        for example in _examples(rows, trained_role):
            ready.append(example)
            size += len(example[2])
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in ready], arrow)
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in ready], arrow)

    arrow = pa.schema([("id", to_arrow_type(id_type)), ("example", pa.int32()), ("text", pa.string()),
                       ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("last", pa.bool_())])
    schema = f"id {id_type.simpleString()}, example int, text string, loss_start long, loss_end long, last boolean"
    return ordered.select("id", "role", "text").mapInArrow(expand, schema).withColumnRenamed("id", id_col)


def summarize_examples(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read examples back and state what each conversation holds, to compare with its source.

    Returns the id column, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all trained text in order) and ``formatted_chars`` (of all its examples).
    Only the last example of a conversation is parsed in full, because it holds all turns.
    """
    reply = F.expr("substring(text, cast(loss_start + 1 as int), cast(loss_end - loss_start as int))")
    parts = examples.select(F.col(id_col).alias("id"), "example", F.when(F.col("last"), F.col("text")).alias("all"),
                            reply.alias("reply"), F.length("text").cast("long").alias("chars"))
    id_type = examples.schema[id_col].dataType

    def digest(batches):
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in parts_columns), strict=True))
        for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
            turns_hash, loss_hash, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, trained, size in own:
                for role, text in parse_turns(formatted or ""):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                trained = unescape(trained or "")
                loss_hash.update(trained.encode())
                loss_chars += len(trained)
                chars += size
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([conv], arrow_id), "n_turns": [n_turns], "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars], "loss_sha256": [loss_hash.hexdigest()], "formatted_chars": [chars]})

    parts_columns, arrow_id = ("id", "all", "reply", "chars"), to_arrow_type(id_type)
    schema = (f"id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    return (parts.repartition("id").sortWithinPartitions("id", "example").mapInArrow(digest, schema)
            .withColumnRenamed("id", id_col))
