"""Phrase counts and scores against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import phrases

SCHEMA = "doc_id long, text string, lang string, size int, phrase string, n long"


def brute_force(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            w = tuple(re.findall("[^ \t]+", piece))
            words[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(w[i:i + k] for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, at_once", [(4, 50), (9, 2_000_000)])
def test_phrases_equal_brute_force(spark, monkeypatch, min_count, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    rng = random.Random(min_count)
    words = ["the", "The", "a", "of", "új", "中", "x-1", "new", "york", "times", "\x1c"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", "\x0b"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [("New York Times new york times", "en")] * 12 + [(None, "en"), ("", None), ("a " * 3000, "de"), (" .,; ", "fr")]
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in phrases.top_phrases(docs, spark, min_count, 40).collect())
    assert got == brute_force(rows, min_count, 40)


@pytest.mark.parametrize("values", [3, 1 << 20, 1 << 31])
def test_distinct_rows_of_any_width(values):
    rng = np.random.default_rng(values)
    rows = rng.integers(0, values, (200, 4))[rng.integers(0, 200, 1000)]
    columns, counts = phrases.distinct(list(rows.T))
    assert dict(zip(zip(*(c.tolist() for c in columns)), counts.tolist())) == Counter(map(tuple, rows.tolist()))


def test_no_documents_have_no_phrases(spark):
    assert phrases.top_phrases(spark.createDataFrame([], SCHEMA), spark).count() == 0
