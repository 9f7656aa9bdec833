"""Transducers and the comparison of sources against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopmart.llm import divergence, transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def look_up(automaton, words):
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    starts = np.cumsum([0, *[len(word) + 1 for word in words[:-1]]])
    return automaton.ordinals(data, starts).tolist()


def test_transducer_gives_each_word_its_place():
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 7))).encode() for _ in range(3000)}
    words = sorted(words | {b"a" * 3000})
    automaton = transducer.Transducer.from_bytes(transducer.build(words).to_bytes())
    assert look_up(automaton, words) == list(range(len(words)))
    assert look_up(automaton, [b"z", b"a" * 3001, b"a" * 2999]) == [-1, -1, -1]
    assert look_up(transducer.build([]), [b"a"]) == [-1]


def test_transducer_is_minimal():
    # Words with equal endings need one state per letter of the ending, however many there are.
    words = sorted(bytes([a, b]) + b"ending" for a in b"abcdef" for b in b"uvwxyz")
    assert len(transducer.build(words).base) == 9


def by_hand(rows, min_documents, top):
    documents, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = (value or "" for value in row)
        words = TERM.findall(text.translate(LOWER))
        documents[lang].update(set(words))
        uses[lang, source].update(words)
        uses[lang, None].update(words)
        groups.add((lang, source))
    found = []
    for lang, source in groups:
        kept = [word for word, n in documents[lang].items() if n >= min_documents]

        def shares(name):
            total = sum(uses[lang, name][word] for word in kept) + 5 * len(kept)
            return {word: 1 + 10**9 * (uses[lang, name][word] + 5) // total for word in kept}

        own, usual = shares(source), shares(None)
        pairs = {other: sum(abs(own[word] - shares(other)[word]) for word in kept)
                 for tongue, other in groups if tongue == lang and other != source}
        terms = {word: own[word] - usual[word] for word in kept
                 if uses[lang, source][word] and own[word] > usual[word]}
        for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(values, key=lambda item: (-values[item], item.encode()))[:limit]
            found += [(lang, source, part, item, values[item], i) for i, item in enumerate(order, 1)]
    return Counter(found)


def made_up_rows():
    draw = random.Random(5)
    words = ["Ab", "ab", "c-d", "été", "Été", "x1y", "long" * 9, "日本", "zz"]
    rows = [(draw.choice(["en", "fr", None, ""]), f"s{draw.randint(0, 4)}",
             " ".join(draw.choices(words, k=draw.randint(0, 12)))) for _ in range(80)]
    return rows + rows[:3] + [("en", None, None), ("en", "silent", "12 34"), ("xx", "a", ""), ("xx", "b", None),
                              ("fr", "s1", "word " * 100_000)]


@pytest.mark.parametrize("terms, size, cells", [(1 << 16, 64 << 20, 1 << 22), (2, 1, 12)])
def test_sources_are_compared_as_by_hand(spark, monkeypatch, terms, size, cells):
    monkeypatch.setattr(divergence, "VOCABULARY_TERMS", terms)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", size)
    monkeypatch.setattr(divergence, "CELLS", cells)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "kept out") for row in rows],
                                 "lang string, source string, text string, ordinal int, term string")
    got = divergence.source_divergence(docs, min_documents=3, top=4)
    assert Counter(map(tuple, got.collect())) == by_hand(rows, 3, 4)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).isEmpty()
