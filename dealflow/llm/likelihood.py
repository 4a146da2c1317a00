"""Document probabilities under a language model that gives every string some probability.

A word's probability is its discounted share of the training words; what the
discount frees goes to a subword lattice, which sums over all ways to spell
the word with the pieces of an existing vocabulary.  Shares are kept per class
of documents (their language), and a document's probability is the mean over
the classes.  A small part of the weight goes to words that the document has
already used.

No table of all words is ever in one place.  Blocks of documents send their
distinct words to shards, which add up the counts and send them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.lattice import Pieces, expected_counts, log_probabilities
from dealflow.llm.tables import stored
from dealflow.llm.text import in_slices, ragged, words

#: Weight of all training words beside those of the class; weight of words that the document has used, after many words.
SHARED, REUSED = 0.1, 0.1
#: Classes with at least this share of all rows get word shares of their own; a corpus has at most 100 of them.
CLASS_SHARE = 0.01
_SPREAD = np.random.default_rng(5).integers(1, 1 << 62, 256, dtype=np.uint64)
#: Slots of the totals: training documents and words per class from these on, then words seen once, twice and at all. Pieces have slots from 0.
_DOCS, _WORDS, _ONCE, _TWICE, _KNOWN = -100, -200, -1, -2, -3


def _binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in values], pa.binary())


def _coded_words(docs: DataFrame, shards: int, classes: int, kind: str) -> DataFrame:
    """For each block of documents, a row (shard -1) with its words as codes, and a row per shard with distinct words and their training counts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in in_slices(batches, "text", 16 << 20):
            codes, distinct, bounds = words(part.column("text"))
            train, group = (part.column(c).to_numpy(zero_copy_only=False) for c in ("train", "class"))
            _, offsets, data = distinct.buffers()
            offsets = np.frombuffer(offsets, np.int32)[: len(distinct) + 1]
            shard = np.zeros(0, np.int64)
            if len(distinct):
                shard = (np.add.reduceat(_SPREAD[np.frombuffer(data, np.uint8)[: offsets[-1]]], offsets[:-1]) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            codes = place[codes]
            weight = np.repeat(train, np.diff(bounds))
            counts = np.bincount(codes[weight].astype(np.int64) * classes + np.repeat(group, np.diff(bounds))[weight], minlength=classes * len(order)).astype(np.int32).reshape(-1, classes)
            found, firsts = np.unique(shard[order], return_index=True)
            ends = np.append(firsts, len(order))[1:]
            lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(order)).astype(np.int32)), distinct.take(pa.array(order)))
            n = len(found)
            ids = pa.array([part.column("id").to_pylist()] + [None] * n, pa.list_(part.schema.field("id").type))
            yield pa.record_batch(
                {
                    "block": pa.array(np.full(n + 1, block)),
                    "shard": pa.array(np.append(-1, found).astype(np.int32)),
                    "ids": ids,
                    "about": _binary([np.stack([np.diff(bounds), train, group]).astype(np.int64)] + [np.zeros(0)] * n),
                    "words": pa.concat_arrays([pa.array([[]], lists.type), lists]),
                    "numbers": _binary([codes.astype(np.int32)] + [counts[a:b] for a, b in zip(firsts, ends, strict=True)]),
                }
            )
            block += 1

    return docs.mapInArrow(apply, f"block long, shard int, ids array<{kind}>, about binary, words array<binary>, numbers binary")


def _merged(table: pa.Table, classes: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """A shard's words from all blocks: code of each entry, distinct words, and training counts per distinct word and class."""
    coded = table.column("words").combine_chunks().flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.frombuffer(b"".join(table.column("numbers").to_pylist()), np.int32).reshape(-1, classes)
    counts = np.stack([np.bincount(codes, entries[:, k], len(coded.dictionary)) for k in range(classes)], axis=1)
    return codes, coded.dictionary, counts


def score_texts(docs: DataFrame, pieces_path: str, train: Column, class_column: str = "lang", id_column: str = "doc_id", text_column: str = "text", rounds: int = 2) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``; logarithms to base 10.

    Tokens are lower-cased words and one end per text; null texts are empty.
    The rows for which ``train`` holds teach the model.  ``base_score`` uses
    plain word counts with 0.5 added.  Rows with rare or null classes share
    one class.  Repeated rows and ids are scored each on their own.
    """
    n_rows = docs.count()
    frequent = docs.where(F.col(class_column).isNotNull()).groupBy(class_column).count().where(F.col("count") >= CLASS_SHARE * n_rows)
    names = [x[0] for x in frequent.orderBy(F.desc("count"), class_column).collect()]
    classes, shards = len(names) + 1, ceil(n_rows / 2_000) or 1
    number = F.coalesce(*[F.when(F.col(class_column) == name, k) for k, name in enumerate(names, 1)], F.lit(0)) if names else F.lit(0)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), number.alias("class"), F.coalesce(train, F.lit(False)).alias("train"))
    kind = dict(rows.dtypes)["id"]
    coded = stored(_coded_words(rows, shards, classes, kind), "coded-words")
    by_shard = coded.where("shard >= 0").select("block", "shard", "words", "numbers").groupBy("shard")

    pieces = Pieces(pieces_path)

    def count(table: pa.Table) -> pa.Table:
        _, distinct, counts = _merged(table, classes)
        total = counts.sum(axis=1)
        seen = np.flatnonzero(total)
        used = expected_counts(pieces, distinct.take(pa.array(seen)), total[seen])
        slots = np.concatenate([np.flatnonzero(used), _WORDS - np.arange(classes), [_ONCE, _TWICE, _KNOWN]])
        values = np.concatenate([used[used > 0], counts.sum(axis=0), [(total == 1).sum(), (total == 2).sum(), len(seen)]])
        return pa.table({"slot": slots, "value": values})

    for _ in range(rounds):
        found = by_shard.applyInArrow(count, "slot long, value double").groupBy("slot").agg(F.sum("value"))
        totals = dict(map(tuple, found.collect()))  # a row for each piece of the vocabulary at most
        used = np.array([totals.get(k, 0.0) for k in range(len(pieces.hashes))]) + 0.01
        pieces.log_weights = np.log(used / used.sum())
    totals |= {_DOCS - x["class"]: x["count"] for x in rows.where("train").groupBy("class").count().collect()}

    def look_up(table: pa.Table) -> pa.Table:
        codes, distinct, counts = _merged(table, classes)
        spelt = log_probabilities(pieces, distinct).astype(np.float32)
        values = np.concatenate([counts.astype(np.int32), spelt.view(np.int32)[:, None]], axis=1)[codes]
        ends = np.cumsum([len(x) for x in table.column("words").combine_chunks()])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "found": _binary(np.split(values, ends[:-1]))})

    known, ends = (np.array([totals.get(at - k, 0.0) for k in range(classes)]) for at in (_WORDS, _DOCS))
    n, distinct = known.sum() + ends.sum(), totals.get(_KNOWN, 0.0) + (ends.sum() > 0)
    once, twice = totals.get(_ONCE, 0.0), totals.get(_TWICE, 0.0)
    discount = (once + 0.5) / (once + 2 * twice + 1)

    def base(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (n + 0.5 * (distinct + 1)))

    def score(blocks: pa.Table, looked_up: pa.Table) -> pa.Table:
        looked_up = looked_up.sort_by("shard")
        found = np.frombuffer(b"".join(looked_up.column("found").to_pylist()), np.int32).reshape(-1, classes + 1)
        codes = np.frombuffer(blocks.column("numbers")[0].as_py(), np.int32).astype(np.int64)
        lengths = np.frombuffer(blocks.column("about")[0].as_py(), np.int64).reshape(3, -1)[0]
        counts, spelt = found[:, :classes].astype(np.float64), np.exp(found[:, classes].copy().view(np.float32).astype(np.float64))
        total = counts.sum(axis=1)
        held = discount * totals.get(_KNOWN, 0.0)
        everywhere = (np.maximum(total - discount, 0) + max(held, 1e-3) * spelt) / max(n, 1)

        # How often the document has used the word before, and how many words it has had.
        owner, since = np.repeat(np.arange(len(lengths)), lengths), ragged(np.zeros_like(lengths), lengths)
        order = np.argsort(owner * len(found) + codes, kind="stable")
        fresh = np.flatnonzero(np.concatenate([[True], np.diff((owner * len(found) + codes)[order]) != 0])) if len(order) else order
        runs = np.diff(np.append(fresh, len(order)))
        before = np.empty(len(order))
        before[order] = ragged(np.zeros_like(runs), runs)
        trust = REUSED * since / (since + 50)
        reused = trust * before / np.maximum(since, 1)

        untrusted = np.log(1 - REUSED * lengths / (lengths + 50))  # what is left for the end of a text after all its words

        starts, filled = np.cumsum(lengths) - lengths, lengths > 0

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(lengths))
            if filled.any():
                sums[filled] = np.add.reduceat(values, starts[filled])
            return sums

        scores = []
        for k in range(classes):
            own, size = counts[:, k], known[k] + ends[k]
            if not size:
                continue
            share = (1 - SHARED) * own / size + SHARED * everywhere
            end = (1 - SHARED) * ends[k] / size + SHARED * (ends.sum() + 0.5) / (n + 1)
            scores.append(per_text(np.log((1 - trust) * share[codes] + reused)) + np.log(end) + untrusted)
        if not scores:
            scores.append(per_text(np.log((1 - trust) * everywhere[codes] + reused)))
        return pa.table(
            {
                "id": blocks.column("ids").combine_chunks().flatten(),
                "n_tokens": lengths + 1,
                "n_known": per_text((total > 0)[codes].astype(np.float64)).astype(np.int64) + int(ends.sum() > 0),
                "train_tokens": np.full(len(lengths), int(n)),
                "base_score": per_text(base(total)[codes]) + base(ends.sum()),
                "score": (np.logaddexp.reduce(scores, axis=0) - np.log(len(scores))) / np.log(10),
            }
        )

    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = by_shard.applyInArrow(look_up, "block long, shard int, found binary").groupBy("block")
    return coded.where("shard = -1").select("block", "ids", "about", "numbers").groupBy("block").cogroup(found).applyInArrow(score, schema)
