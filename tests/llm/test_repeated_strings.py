"""Repeated strings against a version that counts every string of every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopmart.llm import repeated_strings
from shopmart.llm.suffixes import repeated_starts


def test_transform_finds_the_repeated_strings_of_small_texts():
    draw = np.random.default_rng(1)
    for _ in range(150):
        length, size = int(draw.integers(1, 30)), int(draw.integers(1, 300))
        data = draw.integers(1, int(draw.integers(2, 5)), size).astype(np.uint8).tobytes()
        data = data[:100] + data[:40] + data[100:]
        strings = [data[i:i + length] for i in range(len(data) - length + 1)]
        times = Counter(strings)
        found = repeated_starts(np.frombuffer(data + b"\0", np.uint8), length)[:len(strings)]
        assert found.tolist() == [times[string] > 1 for string in strings]


def by_hand(texts, length):
    """Per text what is left and the spans removed."""
    data = [(text or "").encode() for text in texts]
    times = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    results = []
    for text in data:
        gone = {j for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1
                for j in range(i, i + length)}
        spans = [(i, next(j for j in range(i, len(text) + 1) if j not in gone))
                 for i in sorted(gone) if i - 1 not in gone]
        results.append((bytes(b for i, b in enumerate(text) if i not in gone), spans))
    return results


def made_up_texts():
    draw = random.Random(2)

    def words(n):
        return " ".join("".join(draw.choices("abcdefgé", k=draw.randint(1, 8))) for _ in range(n))

    passage, copy = words(40), words(60)
    texts = [words(draw.randint(0, 90)) for _ in range(20)]
    texts += [words(20) + passage[draw.randint(0, 60):] + words(20) for _ in range(12)]
    texts += [copy, copy, copy[:150] + "X" + copy[150:], copy[5:], None, "", "short", "short"]
    # Strings that repeat within one text, at every distance, and one far longer than the rest.
    return texts + ["ab" * 120, "é" * 90, "x\0y" * 50, words(30) + passage + words(3000) + passage]


@pytest.mark.parametrize("text_bytes, block_bytes, stretches", [(4 << 20, 2 << 20, 4096), (500, 600, 4096), (4 << 20, 2 << 20, 1)])
def test_repeated_bytes_go_as_by_hand(spark, monkeypatch, text_bytes, block_bytes, stretches):
    monkeypatch.setattr(repeated_strings, "TEXT_BYTES", text_bytes)
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_strings, "STRETCHES", stretches)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "old", i) for i, text in enumerate(texts)],
                                 "doc_id long, text string, kept string, start int")
    got = repeated_strings.remove_repeated_strings(docs, 100).orderBy("doc_id").collect()
    assert [(bytes(r.kept), [tuple(span) for span in r.removed]) for r in got] == by_hand(texts, 100)
    assert [(r.text, r.start) for r in got] == [(text, i) for i, text in enumerate(texts)]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long = "".join(map(str, range(100)))
    rows = [(1, long), (1, long), (2, "other " + long[::-1]), (None, long[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_strings.remove_repeated_strings(docs, 100).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 190), (1, 0), (1, 0), (2, 196)]
    assert repeated_strings.remove_repeated_strings(docs.limit(0), 100).isEmpty()
    with pytest.raises(ValueError):
        repeated_strings.remove_repeated_strings(docs, 10)
