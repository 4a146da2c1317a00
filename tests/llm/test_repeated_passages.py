"""Removal of repeated passages against a count of all strings; the texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dealflow.llm import repeated_passages
from dealflow.llm.repeated_passages import WIDTH, without_repeats

WORDS = ["alpha", "beta", "é", "zürich", "the", "of", "and", "0", "ß", "\0", "longerword"]


def removed(texts: list[bytes]) -> list[tuple[int, bytes, int]]:
    """Size, bytes left and number of removed runs for each text, by counting every string."""
    seen = Counter(x[i : i + WIDTH] for x in texts for i in range(len(x) - WIDTH + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - WIDTH + 1):
            if seen[text[i : i + WIDTH]] > 1:
                gone[i : i + WIDTH] = True
        out.append((len(text), bytes(np.frombuffer(text, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = [prose(k) for k in (40, 45, 60, 200)]
    rows = [None, "", "short", "a" * 199, "a" * 200, "a" * 500, "ab" * 300, *[prose(300)] * 3]
    rows += [prose(rng.randint(0, 60)) + rng.choice(shared) + prose(rng.randint(0, 60)) for _ in range(50)]
    base = prose(400)
    return rows + [f"{base[:k]}{k}{base[k + 1 :]}" for k in rng.choices(range(len(base)), k=30)]


@pytest.mark.parametrize("most_alike", [1_000, 5])
def test_matches_a_count_of_all_strings(spark, monkeypatch, texts, most_alike):
    monkeypatch.setattr(repeated_passages, "MOST_ALIKE", most_alike)  # the smaller one divides groups over and over
    table = spark.createDataFrame([(k % 7 or None, x, k, "clash") for k, x in enumerate(texts)], "doc_id long, text string, near int, core string")
    found = [(x.n_bytes, bytes(x.kept), len(x.spans)) for x in without_repeats(table).collect()]
    assert sorted(found) == sorted(removed([(x or "").encode() for x in texts]))


def test_spans_tell_what_went(spark):
    passage = "".join(random.Random(2).choices("abcdefgh ", k=250))
    table = spark.createDataFrame([(1, f"first {passage}"), (2, f"{passage} second")], "doc_id long, text string")
    found = {x.id: ([tuple(y) for y in x.spans], bytes(x.kept)) for x in without_repeats(table).collect()}
    assert found == {1: ([(6, 256)], b"first "), 2: ([(0, 250)], b" second")}


def test_texts_longer_than_a_chunk(spark):
    rng = np.random.default_rng(3)
    long = rng.integers(97, 123, 2 * repeated_passages.CHUNK + 500, np.uint8).tobytes().decode()
    edge = repeated_passages.CHUNK
    table = spark.createDataFrame([(1, long), (2, long[edge - 150 : edge + 150])], "doc_id long, text string")
    found = {x.id: [tuple(y) for y in x.spans] for x in without_repeats(table).collect()}
    assert found == {1: [(edge - 150, edge + 150)], 2: [(0, 300)]}


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
