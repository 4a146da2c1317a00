"""Hard negatives for training embeddings: near rows with another label.

Every anchor gets its nearest rows of the same label as positives, and for each
of them the nearest rows of other labels that come almost as close.  Nearness is
the inner product of integer components, found by Kronecker substitution: the
components of several candidates are made positive and laid side by side in one
wide number, so that one multiplication for each component of the anchor serves
them all, and each exact product is read from its own bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import stored
from dealflow.llm.vectors import as_matrix

#: Anchors that are sent to the executors together, about.
ANCHORS = 20_000
#: Anchors and candidates that are multiplied at once.
TILE = 1_000, 2_048
#: Squared lengths from here on are too large for exact scores of 64 bits.
TOO_LONG = 2.0**60
_NONE = np.iinfo(np.int64).min


class Packing(NamedTuple):
    """How candidates share a number: each adds ``bias`` to its components and has ``bits`` of its own, ``fields`` of them side by side.

    Numbers are doubles as long as these hold the exact product, else integers of any size.
    """

    bias: int
    bits: int
    fields: int
    kind: type

    @classmethod
    def of(cls, largest: int, width: int) -> Packing:
        bits = (4 * largest * largest * width).bit_length() + 1
        return cls(largest, bits, 52 // bits, np.float64) if bits <= 52 else cls(largest, bits, 8, object)

    def pack(self, candidates: np.ndarray) -> np.ndarray:
        """Rows of integers, ``fields`` in one; the last one may have room left."""
        rows = np.full((-(-len(candidates) // self.fields) * self.fields, candidates.shape[1]), self.bias).astype(self.kind)
        rows[: len(candidates)] += as_integers(candidates, self.kind)
        return sum(rows[k :: self.fields] * self.kind(1 << self.bits * k) if self.kind is np.float64 else rows[k :: self.fields] * (1 << self.bits * k) for k in range(self.fields))

    def scores(self, anchors: np.ndarray, packed: np.ndarray, n: int) -> np.ndarray:
        """Inner products of all anchors with the ``n`` candidates in ``packed``."""
        anchors = as_integers(anchors, self.kind)
        left = anchors @ packed.T
        left = left.astype(np.int64) if self.kind is np.float64 else left
        half, shift = 1 << self.bits - 1, as_integers(anchors.sum(axis=1) * self.bias, np.int64 if self.kind is np.float64 else object)
        found = np.empty((len(anchors), packed.shape[0] * self.fields), np.int64)
        for k in range(self.fields):
            one = (left + half) % (1 << self.bits) - half
            found[:, k :: self.fields] = one - shift[:, None]
            left = (left - one) // (1 << self.bits)
        return found[:, :n]


def as_integers(values: np.ndarray, kind: type) -> np.ndarray:
    """Whole doubles as numbers of another kind; Python's integers for ``object``."""
    if kind is object and values.dtype != object:
        return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)
    return values.astype(kind)


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Indices of the ``most`` highest scores of each group, smaller ids first among equals."""
    order = np.lexsort((ids, -score, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < most]


class Anchors(NamedTuple):
    """A block of anchors; ``limits`` has the scores of their positives, if these are known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray | None = None


def _search(rows: DataFrame, anchors: Anchors, packing: Packing, most: int, closeness: tuple[int, int]) -> DataFrame:
    """(request, id, score): for each task of ``rows``, the best answers to each request.

    Without limits, anchor i requests rows of its own label.  With limits, its
    positive k is request i * (number of limits) + k for rows of other labels
    that score at most as high and at least ``closeness`` of that.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)
    part, whole = closeness

    def requests(block: Anchors, first: int, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        numbers = np.arange(first, first + len(scores))
        if block.limits is None:
            yield numbers, np.where(same, scores, _NONE)
            return
        for k, limit in enumerate(block.limits[first : first + len(scores)].T):
            limit = limit[:, None]
            fits = ~same & (limit != _NONE) & (scores <= limit) & (scores * whole >= limit * part)
            yield numbers * block.limits.shape[1] + k, np.where(fits, scores, _NONE)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = sent.value, [np.zeros((3, 0), np.int64)]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE[1]):
                some = batch.slice(at, TILE[1])
                ids, labels = (some.column(x).to_numpy() for x in ("id", "label"))
                packed = packing.pack(as_matrix(some.column("vector"), block.vectors.shape[1]))
                for first in range(0, len(block.ids), TILE[0]):
                    own = slice(first, first + TILE[0])
                    scores = packing.scores(block.vectors[own], packed, len(ids))
                    same = block.labels[own, None] == labels
                    scores[block.ids[own, None] == ids] = _NONE
                    for numbers, fitting in requests(block, first, scores, same):
                        least = np.partition(fitting, -most, axis=1)[:, -most] if len(ids) > most else np.full(len(fitting), _NONE)
                        row, column = np.nonzero((fitting >= least[:, None]) & (fitting != _NONE))
                        held.append(np.stack([numbers[row], ids[column], fitting[row, column]]))
                found = np.concatenate(held, axis=1)
                held = [found[:, best(found[0], found[2], found[1], most)]]
        yield pa.record_batch([pa.array(x) for x in held[0]], ["request", "id", "score"])

    found = rows.mapInArrow(apply, "request long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("request").orderBy(F.col("score").desc(), "id")))
    return ranked.where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    closeness: tuple[int, int] = (4, 5),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all rows where ``anchors`` holds.

    A component x counts as the integer below ``scale`` * x.  Higher scores come
    first, then smaller ids.  A negative's score is at most that of the positive
    and at least ``closeness`` (a fraction) of it, so positives below zero have
    none.  All rows are compared with every anchor; anchors go to the executors
    in blocks of bounded size.  Rows without id, label or vector, with a null or
    non-finite component, or with scores beyond 60 bits take no part.  Shorter
    vectors end in zeros.  Repeated ids count as separate rows that are never
    compared with each other.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**31))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    label = F.xxhash64(label_column).alias("label")
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), label, F.coalesce(anchors, F.lit(False)).alias("anchor"), whole.alias("vector"))
    rows = rows.where(finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("double"))).where(length < TOO_LONG)
    rows = stored(rows.repartition(spark.sparkContext.defaultParallelism), "integer-vectors")
    about = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count(F.when(F.col("anchor"), 1))).first()
    packing = Packing.of(int(about[1] or 1), about[0] or 1)

    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    blocks = ceil(about[2] / ANCHORS)
    for k in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == k)).orderBy("id", "vector").toArrow()  # about ANCHORS rows
        if not chosen.num_rows:
            continue
        block = Anchors(chosen.column("id").to_numpy(), chosen.column("label").to_numpy(), as_matrix(pa.concat_arrays(chosen.column("vector").chunks), about[0]))
        near = _search(rows.select("id", "label", "vector"), block, packing, positives, closeness).toArrow()  # a few for each anchor
        request, place = near.column("request").to_numpy(), near.column("rank").to_numpy() - 1
        ids, limits = np.zeros((len(block.ids), positives), np.int64), np.full((len(block.ids), positives), _NONE)
        ids[request, place], limits[request, place] = near.column("id").to_numpy(), near.column("score").to_numpy()
        numbers = np.arange(limits.size)
        pairs = pa.table({"request": numbers, "anchor_id": np.repeat(block.ids, positives), "positive_id": ids.ravel(), "positive_score": limits.ravel()})
        far = _search(rows.select("id", "label", "vector"), block._replace(limits=limits), packing, negatives, closeness)
        far = far.join(F.broadcast(spark.createDataFrame(pairs)), "request")
        found = found.unionByName(far.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return found
