"""Pre-token encoding with a byte-pair vocabulary that lower-cases text and marks word ends.

Tokens of such a vocabulary never cross the borders of pre-tokens (runs of
letters, single digits, runs of other characters), so a text's ids are those of
its pre-tokens in a row.  ``worker_encoder`` encodes each pre-token once per
worker, over all the tasks that the worker runs.  Words and texts for which its cut might differ from the tokenizer's
own go through the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Container
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_UNITS = 600_000  # pre-tokens a worker remembers before it starts afresh
# Special tokens may hold white space; some control characters are white space to only one side.
_UNSAFE = re.compile("<\\||[\x00\x1c-\x1f\x85᠎]")
# Letters of plain text are ASCII or Latin-1, where lower-casing is one to one.
_PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ]*")
_PRETOKEN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-zß-öø-ÿ0-9]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    with open(tokenizer_path(name, folder), "rb") as f:
        return f.read()


def units_of(text: str | None) -> list[str] | None:
    """The pre-tokens of a text, with any word of other scripts in one piece; None: the text must stay whole."""
    text = text or ""
    if _PLAIN.fullmatch(text):
        return None if "<|" in text else _PRETOKEN.findall(text.lower())
    if _UNSAFE.search(text):
        return None
    return [u for w in text.split() for u in (_PRETOKEN.findall(w.lower()) if _PLAIN.fullmatch(w) else (w,))]


def _byte_letters() -> dict[int, str]:
    """The vocabulary's letter for each byte: itself where printable, else the next free one from U+0100."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


class PretokenEncoder:
    """Token ids without added special tokens, as little-endian unsigned 32-bit numbers."""

    letters = _byte_letters()

    def __init__(self, vocabulary: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_unit(self, unit: str) -> bytes:
        if not _PLAIN.fullmatch(unit):
            return self.encode(unit)
        spelled = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])

    def learn(self, units: set[str], elsewhere: Container[str] = ()) -> None:
        """Have the ids of all ``units`` in ``known``, except those that ``elsewhere`` has."""
        fresh = [u for u in units if u not in self.known and u not in elsewhere]
        if len(self.known) + len(fresh) > CACHED_UNITS:
            self.known.clear()
            fresh = [u for u in units if u not in elsewhere]
        self.known.update((u, self._encode_unit(u)) for u in fresh)

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null and empty texts have none."""
        split = [units_of(t) for t in texts]
        self.learn(set().union(*(u for u in split if u)))
        of = self.known.__getitem__
        return [self.encode(t) if u is None else b"".join(map(of, u)) for t, u in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: bytes) -> PretokenEncoder:
    """This process's encoder: a task finds what earlier tasks of its worker have learned."""
    return PretokenEncoder(vocabulary)
