"""Nearest neighbours with a tree of k-means clusters, searched best bin first.

A query opens the clusters in the order of their distance, going down where a
cluster has parts, and visits as many leaves as a set of trial queries needed
to find the wanted share of their true neighbours, and more where these hold too
few vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import stored
from dealflow.llm.vectors import as_matrix, is_usable, sample_matrix

#: Parts of a cluster; vectors in a leaf, about; most vectors of a leaf that one task compares.
BRANCHES, LEAF_ROWS, BLOCK_ROWS = 16, 250, 20_000
#: Trial queries, and the share of their true neighbours that must be found.
TRIALS, RECALL = 300, 0.97


def _squares(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.maximum((queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * queries @ vectors.T, 0)


class Tree:
    """Cluster centres by node; a node's parts have the numbers ``parts[node]``, and a leaf has none."""

    def __init__(self, sample: np.ndarray, total: int, seed: int = 11):
        rng, self.parts, centres = np.random.default_rng(seed), [[]], [np.zeros(sample.shape[1])]
        waiting = [(0, sample)]
        while waiting:
            node, mine = waiting.pop()
            k = min(BRANCHES, ceil(len(mine) * total / max(len(sample), 1) / LEAF_ROWS))
            if k < 2 or len(mine) <= k:
                continue
            middle = mine[rng.choice(len(mine), k, replace=False)]
            for _ in range(8):
                nearest = _squares(mine, middle).argmin(axis=1)
                middle = np.stack([mine[nearest == j].mean(axis=0) if (nearest == j).any() else middle[j] for j in range(k)])
            nearest = _squares(mine, middle).argmin(axis=1)
            if (nearest == nearest[0]).all():
                continue
            self.parts[node] = list(range(len(centres), len(centres) + k))
            centres.extend(middle)
            self.parts.extend([] for _ in range(k))
            waiting.extend((self.parts[node][j], mine[nearest == j]) for j in range(k))
        self.centres = np.stack(centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down to the nearest part until there are none."""
        found, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            found[rows] = node
            if (parts := self.parts[node]) and len(rows):
                nearest = _squares(vectors[rows], self.centres[parts]).argmin(axis=1)
                waiting.extend((part, rows[nearest == j]) for j, part in enumerate(parts))
        return found

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if parts := self.parts[node]:
                for distance, part in zip(((self.centres[parts] - query) ** 2).sum(axis=1).tolist(), parts, strict=True):
                    heapq.heappush(queue, (distance, part))
            else:
                yield node


def closest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the ``k`` nearest rows to each query, without itself; ties go to smaller ids."""
    found = []
    for begin in range(0, len(queries), 64):
        rough = _squares(queries[begin : begin + 64], vectors)
        rough[query_ids[begin : begin + 64, None] == ids] = np.inf
        for j, near in enumerate(rough, begin):
            edge = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
            scale = (queries[j] ** 2).sum() + 1
            rows = np.flatnonzero(np.isfinite(near) & (near <= edge + 1e-9 * (edge + scale if np.isfinite(edge) else 1)))
            exact = np.sqrt(((vectors[rows] - queries[j]) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], exact))[:k]
            found.append((np.full(len(best), j), rows[best], exact[best]))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of (query_id, id, score) per query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest rows to each row for which ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; a query isn't its
    own neighbour; ties go to smaller ids; all rows are returned if fewer than
    ``k`` are left.  Null or zero vectors and those with null or non-finite
    components take no part, nor do rows with a null id.  Shorter vectors
    count as filled up with zeros.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = stored(rows.where(is_usable("vector") & F.col("id").isNotNull()), "search-vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    indexed = stored(indexed, "indexed-vectors")
    width = indexed.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = sample_matrix(indexed, "vector", 2)
    tree = Tree(np.pad(sample, ((0, 0), (0, width - sample.shape[1]))), indexed.count())
    queries = rows.where("asks").select("id", "vector")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(as_matrix(batch.column("vector"), width))))

    kind = dict(rows.dtypes)["vector"]
    indexed = stored(indexed.mapInArrow(place, f"id long, vector {kind}, leaf long"), "leaves")

    trials = queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS).toArrow()
    trial_ids, trial_vectors = trials.column("id").to_numpy(), as_matrix(pa.concat_arrays(trials.column("vector").chunks) if trials.num_rows else pa.array([], pa.list_(pa.float64())), width)

    def all_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            query, row, score = closest(trial_vectors, trial_ids, as_matrix(batch.column("vector"), width), ids, k)
            yield pa.record_batch([pa.array(query), pa.array(ids[row]), pa.array(score), batch.column("leaf").take(pa.array(row))], ["query_id", "id", "score", "leaf"])

    visits = [1]
    ranks: dict[int, dict[int, int]] = {}
    for x in _best(indexed.mapInArrow(all_rows, "query_id long, id long, score double, leaf long"), k).collect():  # k rows for each trial query
        if x.query_id not in ranks:
            ranks[x.query_id] = {leaf: n for n, leaf in enumerate(tree.best_first(trial_vectors[x.query_id]), 1)}
        visits.append(ranks[x.query_id][x.leaf])
    visits = int(np.quantile(visits, RECALL, method="higher"))

    sizes = {x.leaf: x["count"] for x in indexed.groupBy("leaf").count().collect()}  # a row for each leaf of the tree

    def opened(query: np.ndarray) -> list[int]:
        chosen, held = [], 0
        for leaf in tree.best_first(query):
            if len(chosen) >= visits and held > k:  # one of them may be the query itself
                break
            chosen.append(leaf)
            held += sizes.get(leaf, 0)
        return chosen

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [opened(query) for query in as_matrix(batch.column("vector"), width)]
            row = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
            yield batch.take(row).append_column("leaf", pa.array([leaf for x in lists for leaf in x], pa.int64()))

    # Large leaves are dealt out to several tasks, and their queries go to each.
    blocks = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row for each leaf of the tree
    held = indexed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    asked = queries.mapInArrow(open_leaves, f"id long, vector {kind}, leaf long").join(blocks.toDF("leaf", "parts"), "leaf")
    asked = asked.withColumn("block", F.explode(F.expr("sequence(0, parts - 1)")))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        sides = [(x.column("id").to_numpy(), as_matrix(x.column("vector"), width)) if x.num_rows else (np.zeros(0, int), np.zeros((0, width))) for x in (asked, held)]
        (query_ids, queries), (ids, vectors) = sides
        query, row, score = closest(queries, query_ids, vectors, ids, k) if len(ids) else closest(queries[:0], query_ids, vectors, ids, k)
        return pa.table({"query_id": query_ids[query], "id": ids[row], "score": score})

    keys = ["leaf", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    return _best(found, k).select("query_id", "rank", "id", "score")
