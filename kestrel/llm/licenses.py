"""Licence notices in texts: phrases found by an Aho-Corasick automaton, identifier tags read as expressions.

The automaton runs once over each text's words and finds all phrases wherever
their words stand consecutively.  Where it finds an identifier tag, the licence
expression behind the tag is read from the text and evaluated by a
shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents, words_of

# Phrases that a scan always counts, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notice phrases, and their labels.
NOTICE_PHRASES = {
    "apache license": "apache", "mit license": "mit", "mozilla public license": "mpl", "bsd license": "bsd",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "creative commons attribution": "cc-by", "creative commons zero": "cc0", "public domain": "public-domain",
    "permission is hereby granted free of charge": "mit", "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_PART = re.compile(r"[A-Za-z0-9.+:-]+|[()]")
# How the names of public licences begin; "LicenseRef-" names one of the author's own.
_NAME = re.compile(
    "(0BSD|AAL|AFL|AGPL|Apache|APSL|Artistic|BlueOak|BSD|BSL|bzip2|CC|CDDL|CDLA|CECILL|CERN|CPAL|CPL|curl|ECL|EFL|EPL|EUPL|FSFAP|FTL|GFDL|GPL|HPND|IJG|"
    "ImageMagick|IPL|ISC|JSON|LGPL|Libpng|LicenseRef|LPPL|MIT|MPL|MS-PL|MS-RL|MulanPSL|NCSA|NTP|ODbL|ODC|OFL|OLDAP|OpenSSL|OSL|PDDL|PHP|PostgreSQL|PSF|"
    "Python|QPL|Ruby|SGI|Sleepycat|SSPL|Unicode|Unlicense|UPL|Vim|W3C|WTFPL|X11|Zlib|ZPL)(?![A-Za-z])", re.IGNORECASE)
_RANK = {"or": 1, "and": 2, "with": 3}
_RESTRICTED = ("GPL", "LGPL", "AGPL", "MPL", "EPL", "CC-BY-SA", "CC-BY-NC", "CC-BY-ND")
# How sure a finding makes the scan that the text states a licence.
CERTAINTY = {"base": 0.6, "notice": 0.8, "tag": 0.95}


def evaluate(expression: str) -> tuple[list[str], bool] | None:
    """The licences that an expression names, and whether it can be met with permissive ones only.

    ``with`` binds tightest, then ``and``, then ``or``.  Reading stops where the
    text stops being an expression, such as at a comment's end; None if it
    never was one.
    """
    values: list[tuple[list[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # an exception loosens its licence and is no licence itself
            values.append(([f"{left[0][-1]} WITH {right[0][0]}"], left[1]))
        else:
            free = left[1] or right[1] if operator == "or" else left[1] and right[1]
            values.append((left[0] + right[0], free))

    operand = True
    for part in _PART.findall(expression):
        word = part.lower()
        if operand and part == "(":
            waiting.append(part)
        elif operand and part != ")" and word not in _RANK and (_NAME.match(part) or waiting[-1:] == ["with"]):
            values.append(([part], not part.upper().startswith(_RESTRICTED)))
            operand = False
        elif not operand and word in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and part == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while operand and waiting:  # brackets that hold nothing, and the operator before them
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES).items():
        found.add_word(f" {phrase} ", (len(phrase.split()), label, "base" if phrase in BASE_PHRASES else "notice"))
    found.add_word(f" {TAG} ", (len(TAG.split()), None, "tag"))
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Words, base places, first and last of them, base labels, all labels, score and expressions of one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places, base, labels, doubt, expressions = [], set(), set(), {}, []
    passed, read = 0, 0  # words that end before byte ``read``
    for end, (size, label, kind) in automaton.iter(joined.decode("latin-1")):
        doubt[kind] = 1 - CERTAINTY[kind]
        if kind == "base":
            passed, read = passed + joined.count(b" ", max(read, 1), end + 1), end + 1
            places.append(passed - size)
            base.add(label)
        elif label:
            labels.add(label)
    if "tag" in doubt:
        found = [x for m in _EXPRESSION.finditer(text) if (x := evaluate(m[1]))]
        expressions = [{"licenses": names, "permissive": free} for names, free in found]
        labels.update(n.lower().replace(",", " ") for names, _ in found for n in names)
        if not found:
            del doubt["tag"]
    score = 1.0
    for d in doubt.values():
        score *= d
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1 - score, expressions)


_SCAN = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
         "expressions array<struct<licenses: array<string>, permissive: boolean>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """What ``scan_text`` finds in every row of ``docs``; null and empty texts have no words, labels or score."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "expressions"]

    def run(batches):
        automaton = _automaton()
        for b in batches:
            found = pd.DataFrame([scan_text(t, automaton) for t in b["text"]], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"}).assign(doc_id=b["doc_id"].values)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, f"{_SCAN}, doc_id string") \
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), *names)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_documents(spark, folder))
