"""Mixing targets, search recall, word-count scores and smoothed counts against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import product
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealflow.llm import kneser_ney, likelihood, mixing
from dealflow.llm.vector_search import nearest_neighbours


def shared_out(sizes: list[int]) -> list[float]:
    """Targets by weight 1, 2, 3; what a full source can't give is shared out again until none is over."""
    weights, full = [k % 3 + 1 for k in range(len(sizes))], set()
    while True:
        left = sum(sizes) - sum(3 * sizes[k] for k in full)
        open_weight = sum(w for k, w in enumerate(weights) if k not in full)
        targets = [3.0 * sizes[k] if k in full else left * weights[k] / open_weight for k in range(len(sizes))]
        over = {k for k, x in enumerate(targets) if k not in full and x > 3 * sizes[k] * (1 + 1e-12)}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[5], [100, 100, 100], [1, 1000, 2, 50, 7], [900, 0, 3, 3, 40, 1], [10, 1, 1, 1000, 1, 1, 1]])
def test_targets_match_repeated_sharing(spark, sizes):
    names = [f"s{k}" for k in range(len(sizes) - 1)] + [None]  # null comes last
    found = mixing.source_targets(spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long"))
    targets = {x.source: x.target for x in found.collect()}
    assert np.allclose([targets[x] for x in names], shared_out(sizes))


def test_search_over_many_leaves_finds_nearly_all(spark):
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(300, 12)), 50, axis=0) + rng.normal(size=(15_000, 12)) * 0.3
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert np.allclose(mine.sort_values("rank").score, distance[mine.sort_values("rank").id])
        distance[query] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & set(mine.id))
    assert len(found) == 1500 and hits >= 0.9 * 1500


def test_word_count_scores(spark):
    texts = ["The cat sat", "the dog  sat\tdown", "a cat", "", None, "new Words the"]
    docs = spark.createDataFrame([(k, x, "en") for k, x in enumerate(texts)], "doc_id long, text string, lang string")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (x or "").lower()), None] for x in texts]  # None is the end
    counts = Counter(w for x in tokens[:4] for w in x)
    chance = lambda w: log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for x in likelihood.score_texts(docs, pieces, F.col("doc_id") < 4).collect():
        assert np.isclose(x.base_score, sum(map(chance, tokens[x.id])))
        assert x.n_known == sum(counts[w] > 0 for w in tokens[x.id]) and x.train_tokens == counts.total()


def test_smoothed_pairs_match_the_formula():
    size, rng = 9, np.random.default_rng(4)
    counts = {(a, b): int(n) for (a, b), n in zip(product(range(size), repeat=2), rng.geometric(0.4, size**2) - 1, strict=True) if a != 8}

    def discounts(cells: dict) -> dict[int, float]:
        have = Counter(cells.values())
        share = have[1] / max(have[1] + 2 * have[2], 1)
        return {0: 0.0} | {k: min(max(k - (k + 1) * share * have[k + 1] / max(have[k], 1), 0.1), k - 0.1) for k in (1, 2, 3)}

    def chances(row: dict, off: dict, lower: list[float]) -> list[float]:
        total = sum(row.values())
        if not total:
            return lower
        freed = sum(off[min(n, 3)] for n in row.values()) / total
        return [(row.get(b, 0) - off[min(row.get(b, 0), 3)]) / total + freed * lower[b] for b in range(size)]

    contexts = {b: sum(counts.get((a, b), 0) > 0 for a in range(size)) for b in range(size)}
    single = chances(contexts, discounts(contexts), [1 / size] * size)
    off = discounts(counts)
    table = np.zeros((size, size), np.int64)
    for (a, b), n in counts.items():
        table[a, b] = n
    found = kneser_ney.log_costs(table.ravel(), 2).reshape(size, size)
    for a in range(size):
        want = chances({b: int(table[a, b]) for b in range(size)}, off, single)
        assert np.isclose(sum(want), 1) and np.allclose(found[a], [-log(x) for x in want], atol=1e-4)


def test_quality_counts_every_pair_of_words(spark):
    # Words made up for the test: so many that any smaller number of classes would mix them up.
    rng = np.random.default_rng(8)
    names = np.array([f"{a}{b}{c}" for a, b, c in product("bdfgklmnprst", "aeiou", "bdfgklmnprstvwxyzchjq")])
    texts = [" ".join(names[(rng.integers(len(names)) + np.cumsum(rng.geometric(0.5, 50))) % len(names)]) for _ in range(300)]
    table = spark.createDataFrame([(k, x, "en") for k, x in enumerate(texts)], "doc_id long, text string, lang string")
    model = kneser_ney.fit_quality(table.where("doc_id < 250"), table.select("doc_id"))

    pairs = Counter(pair for x in texts[:250] for pair in zip([None, *x.split()], x.split(), strict=False))
    contexts = Counter(word for _, word in pairs)
    have, have_words = (Counter(x.values()) for x in (pairs, contexts))
    off, off_words = ([0.0, *kneser_ney.discounts([x[k] for k in range(1, 5)])[1:]] for x in (have, have_words))
    followers: dict = {}
    for (before, _), n in pairs.items():
        followers.setdefault(before, []).append(n)
    free = sum(off_words[min(n, 3)] for n in contexts.values()) / len(contexts)
    alone = lambda w: (contexts[w] - off_words[min(contexts[w], 3)] + free) / len(pairs)

    def added(before: str | None, word: str) -> float:
        """What the word before adds to a word's cost."""
        if before not in followers:
            return 0.0
        n, total = pairs[before, word], sum(followers[before])
        left = sum(off[min(k, 3)] for k in followers[before]) / total
        return -log((n - off[min(n, 3)]) / total / alone(word) + left)

    assert model.pairs.tolist() == [*(have[k] for k in range(1, 5)), len(pairs), 250 * 50]
    for x in kneser_ney.judge_quality(table, model).collect():
        codes, bounds = kneser_ney.symbols(pa.array([texts[x.id]]))
        want = model.costs[kneser_ney.runs(codes, bounds)].sum() + sum(added(*pair) for pair in zip([None, *texts[x.id].split()], texts[x.id].split(), strict=False))
        assert np.isclose(x.n_symbols * log(x.perplexity), want, atol=0.05)
