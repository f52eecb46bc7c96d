"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of one word at a time, forwards and
backwards, and gives every byte position a probability per language.  A
document's probability is the mean over all its positions.  A word's labels do
not depend on its neighbours, so each worker labels a word once and adds up
the stored sums for every later occurrence.

The network is written in numpy and trained by backpropagation through time on
a bounded, class-balanced sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import fold_of, read_documents, sample_per_class, words_of

UNDETERMINED = "und"
SPAN = 16  # bytes the network sees at once; longer words are read in pieces
CACHED_WORDS = 400_000  # words a worker remembers before it starts afresh


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _byte_matrix(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values, padded to the longest, and a mask of the real positions."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    flat = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    return flat, np.arange(width) < lengths[:, None]


@dataclass
class ByteTagger:
    """Two gated recurrent layers (one per reading direction) and a softmax over languages."""

    languages: list[str]
    hidden: int = 16
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng, h, n = np.random.default_rng(self.seed), self.hidden, len(self.languages)
        if not self.weights:
            for d in "fb":
                self.weights[f"{d}_in"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
                self.weights[f"{d}_gates"] = rng.normal(0, h ** -0.5, (h, 2 * h)).astype(np.float32)
                self.weights[f"{d}_state"] = rng.normal(0, h ** -0.5, (h, h)).astype(np.float32)
            self.weights["out"] = rng.normal(0, 0.3, (2 * h, n)).astype(np.float32)
            self.weights["bias"] = np.zeros(n, np.float32)

    def _read(self, d: str, data: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position; padding leaves the state as it is."""
        h, w = self.hidden, self.weights
        state = np.zeros((len(data), h), np.float32)
        width = data.shape[1]
        states = np.zeros((width, len(data), h), np.float32)
        for t in range(width) if d == "f" else reversed(range(width)):
            x = w[f"{d}_in"][data[:, t]]
            gates = _sigmoid(x[:, :2 * h] + state @ w[f"{d}_gates"])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(x[:, 2 * h:] + (reset * state) @ w[f"{d}_state"])
            move = update * mask[:, t, None]
            if trace is not None:
                trace.append((t, state, update, reset, fresh, move))
            state = state + move * (fresh - state)
            states[t] = state
        return states

    def label(self, data: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: (position, word, language)."""
        both = np.concatenate([self._read("f", data, mask), self._read("b", data, mask)], axis=2)
        return self._softmax(both @ self.weights["out"] + self.weights["bias"])

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def gradients(self, data: np.ndarray, mask: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the real positions, and its gradient by backpropagation through time."""
        h, w, traces = self.hidden, self.weights, {"f": [], "b": []}
        both = np.concatenate([self._read(d, data, mask, traces[d]) for d in "fb"], axis=2)
        p = self._softmax(both @ w["out"] + w["bias"])
        real, n = mask.T, mask.sum()
        rows = np.arange(len(data))
        loss = float(-(np.log(p[:, rows, target] + 1e-9) * real).sum() / n)
        delta = p.copy()
        delta[:, rows, target] -= 1
        delta *= (real / n)[:, :, None].astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"] = np.einsum("tnh,tnl->hl", both, delta, optimize=True)
        grad["bias"] = delta.sum((0, 1))
        back = delta @ w["out"].T
        for d, part in (("f", back[:, :, :h]), ("b", back[:, :, h:])):
            carry = np.zeros((len(data), h), np.float32)
            for t, state, update, reset, fresh, move in reversed(traces[d]):
                carry = carry + part[t]
                d_fresh = carry * move * (1 - fresh ** 2)
                d_reset_state = d_fresh @ w[f"{d}_state"].T
                d_update = carry * (fresh - state) * mask[:, t, None] * update * (1 - update)
                d_gates = np.concatenate([d_update, d_reset_state * state * reset * (1 - reset)], axis=1)
                grad[f"{d}_state"] += (reset * state).T @ d_fresh
                grad[f"{d}_gates"] += state.T @ d_gates
                np.add.at(grad[f"{d}_in"], data[:, t], np.concatenate([d_gates, d_fresh], axis=1))
                carry = carry * (1 - move) + d_reset_state * reset + d_gates @ w[f"{d}_gates"].T
        return loss, grad

    def fit(self, words: list[bytes], target: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on random batches of words, each language equally often."""
        rng = np.random.default_rng(self.seed)
        data, mask = _byte_matrix(words)
        of = [np.flatnonzero(target == k) for k in range(len(self.languages))]
        of = [x for x in of if len(x)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if of else 1):
            pick = np.concatenate([rng.choice(x, max(1, batch // len(of))) for x in of])
            _, grad = self.gradients(data[pick], mask[pick], target[pick])
            speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= speed * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


class _WordMemory:
    """Summed position probabilities of each word met so far by this worker."""

    def __init__(self, model: ByteTagger) -> None:
        self.model, self.index = model, {}
        self.sums = np.zeros((0, len(model.languages) + 1))

    def add(self, words: set[bytes]) -> None:
        fresh = [w for w in words if w not in self.index]
        if len(self.index) + len(fresh) > CACHED_WORDS:
            self.index, self.sums, fresh = {}, self.sums[:0], list(words)
        new = np.zeros((len(fresh), self.sums.shape[1]))
        # Pieces of like length go through the network together, so that little of it is padding.
        pieces = sorted(((w[i:i + SPAN], k) for k, w in enumerate(fresh) for i in range(0, len(w), SPAN)), key=lambda x: len(x[0]))
        for at in range(0, len(pieces), 4096):
            part, owner = zip(*pieces[at:at + 4096], strict=True)
            data, mask = _byte_matrix(part)
            p = (self.model.label(data, mask) * mask.T[:, :, None]).sum(0)
            np.add.at(new, np.array(owner), np.column_stack([p, mask.sum(1)]))
        self.index.update(zip(fresh, range(len(self.sums), len(self.sums) + len(fresh)), strict=True))
        self.sums = np.concatenate([self.sums, new])

    def documents(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Best language and its mean probability of each text; undetermined without a letter."""
        split = [words_of(t) if t and self.model.languages and has_letter(t) else [] for t in texts]
        self.add(set().union(*split))
        for words in split:
            if not words:
                yield UNDETERMINED, 0.0
                continue
            total = self.sums[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total[:-1].argmax())
            yield self.model.languages[best], float(min(1.0, total[best] / total[-1]))


def spaced_pieces(text: str, most: int) -> list[bytes]:
    """At most ``most`` of the text's words, evenly spaced over all of it; long words count as pieces of SPAN bytes."""
    pieces = [w[i:i + SPAN] for w in words_of(text) for i in range(0, len(w), SPAN)]
    n = min(most, len(pieces))
    return [pieces[k * len(pieces) // n] for k in range(n)]


def train(labelled: DataFrame, docs_per_language: int = 600, words_per_doc: int = 200) -> ByteTagger:
    """Fit a tagger to ``labelled`` (doc_id, text, lang; rows without text or lang are left out).

    The fit sees at most about ``docs_per_language`` documents of each language
    and ``words_per_doc`` words, or pieces of long words, of each.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = sample_per_class(rows, "lang", "doc_id", docs_per_language)

    def spread(batches):
        for b in batches:
            for text, lang in zip(b["text"], b["lang"], strict=True):
                yield pd.DataFrame({"lang": [lang], "words": [b" ".join(spaced_pieces(text, words_per_doc))]})

    found = sample.select("text", "lang").mapInPandas(spread, "lang string, words binary").collect()
    found.sort(key=lambda r: (r["lang"], bytes(r["words"])))
    languages = sorted({r["lang"] for r in found})
    pairs = [(w, languages.index(r["lang"])) for r in found for w in bytes(r["words"]).split()]
    model = ByteTagger(languages)
    if pairs:
        model.fit([w for w, _ in pairs], np.array([k for _, k in pairs]))
    return model


def identify(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, in whole texts.

    Null texts and texts without a letter are ``und`` with score 0; repeated rows give repeated results.
    """
    def run(batches):
        memory = _WordMemory(model)
        for b in batches:
            texts = list(b["text"])
            found = [x for at in range(0, len(texts), 500) for x in memory.documents(texts[at:at + 500])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found]})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, lang_pred string, score double") \
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def keep_identified(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language; null texts and texts without a letter go.

    A model that has learned no language rejects nothing else either.
    """
    at = docs.columns.index("text")

    def run(batches):
        memory = _WordMemory(model)
        for b in batches:
            for part in (b.slice(k, 500) for k in range(0, b.num_rows, 500)):
                texts = part.column(at).to_pylist()
                if model.languages:
                    keep = [lang != UNDETERMINED for lang, _ in memory.documents(texts)]
                else:
                    keep = [bool(t and has_letter(t)) for t in texts]
                yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 4) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
