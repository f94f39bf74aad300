"""Licence scans: notice phrases, identifier tags and licence expressions.

An Aho-Corasick automaton finds all phrases in one pass over a text's words. The
expression after an identifier tag is read with the shunting-yard method.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import plain_words

#: Phrases of words and the label of each; these are counted.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, which only add labels.
MORE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons": "cc",
    "all rights reserved": "reserved",
}
_TAG = "spdx license identifier"
#: How freely text under a licence may be reused, by the start of its name.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.1
_TAG_LINE = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}

RESULT_DDL = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:array<string>,labels:array<string>,score:double>"
RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
])


def freedom(label: str) -> float:
    return next((v for k, v in FREEDOM.items() if label == k or label.startswith(f"{k}-")), UNKNOWN)


def read_expression(text: str) -> tuple[set[str], float] | None:
    """Licences named in an expression such as ``(MIT OR GPL-2.0) AND BSD-3-Clause``
    and how freely it allows reuse: the best choice of an OR, the strictest part of
    an AND; an exception after WITH doesn't change its licence. Anything after the
    expression is ignored; None if there is no valid expression."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(name: str) -> None:
        (more, right), (labels, left) = values.pop(), values.pop()
        if name == "with":
            values.append((labels, left))
        else:
            values.append((labels | more, max(left, right) if name == "or" else min(left, right)))

    want_value, depth = True, 0
    for token in _TOKEN.findall(text):
        name = token.lower()
        if want_value and name == "(":
            waiting.append(name)
            depth += 1
        elif want_value and name not in _BINDS and name != ")":
            values.append(({name}, freedom(name)))
            want_value = False
        elif not want_value and name == ")" and depth:
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
            depth -= 1
        elif not want_value and name in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[name]:
                apply(waiting.pop())
            waiting.append(name)
            want_value = True
        else:
            break
    if want_value or depth:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def phrase_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**MORE_PHRASES, **BASE_PHRASES, _TAG: None}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(automaton: ahocorasick.Automaton, text: bytes | None) -> dict:
    words = plain_words(text)
    joined = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
    places, base, labels, scores, tagged, at, word = 0, set(), set(), [], False, 0, -1
    first = last = None
    for end, phrase in automaton.iter(joined):
        if phrase == _TAG:
            tagged = True
        elif phrase not in BASE_PHRASES:
            labels.add(MORE_PHRASES[phrase])
        else:
            # Starts of phrases can come in any order, by less than a phrase's length.
            start = end - len(phrase) - 1
            word += joined.count(" ", at, start + 1) if start >= at else -joined.count(" ", start + 1, at)
            at = start + 1
            first, last = word if first is None else min(first, word), word if last is None else max(last, word)
            places += 1
            base.add(BASE_PHRASES[phrase])
    scores = [freedom(x) for x in base | labels]
    if tagged:
        for line in _TAG_LINE.findall(text.decode("utf-8", "replace")):
            if read := read_expression(line):
                labels |= read[0]
                scores.append(read[1])
    return {
        "n_words": len(words), "n_base": places, "first_word": first, "last_word": last,
        "base_labels": sorted(base), "labels": sorted(base | labels), "score": min(scores, default=0.0),
    }


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "license") -> DataFrame:
    """Add a struct column ``into``: ``n_words``; ``n_base``, the places of the
    phrases in ``BASE_PHRASES``; ``first_word`` and ``last_word``, where the first
    and the last of them start; ``base_labels``, their labels; ``labels``, also those
    of other notices and of licence expressions; ``score``, how freely the text may
    be reused, from 0 (reserved, or no licence found) to 1, by its strictest notice.

    A null or empty text has no words. A column already called ``into`` is replaced.
    """

    built: list[ahocorasick.Automaton] = []

    @F.arrow_udf(RESULT_DDL)
    def scanned(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(phrase_automaton())
        return pa.array([scan(built[0], x.as_py()) for x in texts], RESULT)

    return docs.withColumn(into, scanned(F.col(text).cast("binary")))
