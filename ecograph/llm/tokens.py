"""Token ids of whole texts, with the ids of recurring words looked up instead of computed again."""

from __future__ import annotations

import array
import functools
import os
import re
from collections.abc import Iterable

from tokenizers import Tokenizer

# White space as the tokenizers' own patterns understand it (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# One white-space character with the word after it, or white space up to the last character before a word. Both
# supported families of tokenizers begin a new piece at each of these places, whatever stands around it.
PIECE = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCachedEncoder:
    """Encodes texts to the ids that ``tokenizer.encode(text, add_special_tokens=False)`` gives.

    For tokenizers that never merge across the start of a word: GPT-2-style byte-level ones, and those that drop
    white space. About ``keep`` words are remembered, so memory stays bounded.
    """

    def __init__(self, path: str, keep: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.known: dict[str, bytes] = {}
        # White space next to a control string is cut in its own way, so texts with one are encoded as they are.
        control = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.control = re.compile("|".join(control) or "(?!)")
        # Where lower case is all that counts, ASCII letters can be lowered first, and fewer words are distinct.
        self.lowers = self._ids(["Aa Zz"]) == self._ids(["aa zz"])

    def _ids(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array.array("I", e.ids).tobytes() for e in encoded]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new pieces. A full stop or comma after a letter always has its own."""
        ended = {p for p in new if p[-1] in ".," and p[-2:-1].lower().isalpha()}
        plain = list((new - ended | {p[:-1] for p in ended} | {".", ","}).difference(self.known))
        self.known.update(zip(plain, self._ids(plain), strict=True))
        self.known.update({p: self.known[p[:-1]] + self.known[p[-1]] for p in ended})

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        texts = list(texts)
        whole = {i for i, t in enumerate(texts) if t and self.control.search(t)}
        pieces = [[] if not t or i in whole else
                  PIECE.findall(t.encode().lower().decode() if self.lowers else t) for i, t in enumerate(texts)]
        if len(self.known) > self.keep:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, text)) for text in pieces]
        for i in whole:
            out[i] = self._ids([texts[i]])[0]
        for p in new:
            if len(p) > 48:  # such words hardly recur, and a few could fill the memory
                del self.known[p]
        return out


@functools.lru_cache(maxsize=2)
def worker_encoder(path: str) -> WordCachedEncoder:
    """The encoder that all tasks of one Python worker share, so that each goes on with the words known so far."""
    return WordCachedEncoder(path)


def in_slices(column, rows: int = 256, chars: int = 4_000_000):
    """Consecutive lists of a string array's values, each bounded in rows and, beyond one value, in characters."""
    part, size = [], 0
    for value in column:
        text = value.as_py()
        if part and (len(part) >= rows or size + len(text or "") > chars):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part
