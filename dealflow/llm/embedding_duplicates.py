"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again along a random projection, and
vectors close to a split go to both sides.  A split that would part too many
close pairs of the data, as inside one dense group, isn't made; such a leaf
stays large and is compared in pairs of blocks.  Trees are added until they
bring together nearly all of these pairs.  Links are counted where they are
found, so that no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.components import connected_components, local_components
from dealflow.llm.tables import stored
from dealflow.llm.text import ragged
from dealflow.llm.vectors import as_matrix, is_usable, sample_matrix

#: Vectors in a leaf, about; share of a node's vectors on each side of a split that go to both children; most vectors of a leaf in one block.
LEAF_ROWS, SPILL, BLOCK_ROWS = 1_500, 0.08, 6_000
#: Places of a split that are tried, as shares of the node's vectors; the share of close pairs that it must keep together; fewer pairs prove nothing.
PLACES, KEPT_TOGETHER, LEAST_PAIRS = (0.5, 0.35, 0.65, 0.2, 0.8), 0.8, 10
#: Share of close pairs to be found, and most trees for that.
RECALL, MAX_TREES = 0.999, 60
#: Vectors whose close ones are looked up among all, and how many of them each gives.
PROBES, PARTNERS = 500, 20


class Forest(NamedTuple):
    """Directions by tree and level; for each tree and node, up to where vectors go left and from where they go right."""

    directions: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector falls into, by row; leaves are numbered across all trees."""
        trees, depth, _ = self.directions.shape
        rows, leaves = [], []
        for tree in range(trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(depth):
                place = (vectors @ self.directions[tree, level])[row]
                left, right = place <= self.lefts[tree, node], place >= self.rights[tree, node]
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node - (2**depth - 1) + tree * 2**depth)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        return rows[order], leaves[order]


def grow_forest(sample: np.ndarray, total: int, left: np.ndarray, right: np.ndarray, seed: int = 3) -> Forest:
    """Trees deep enough for ``total`` vectors, and as many as it takes to bring the close pairs (``left``, ``right``) together."""
    depth = ceil(log2(max(total / LEAF_ROWS, 1)))
    rng, trees, met, shares = np.random.default_rng(seed), [], np.zeros(len(left), bool), []
    while True:
        directions = rng.normal(size=(depth, sample.shape[1]))
        lefts, rights = np.zeros((2, 2**depth - 1))
        members, pairs = {0: np.arange(len(sample))}, {0: np.arange(len(left))}
        for level in range(depth):
            places, ends = sample @ directions[level], (left @ directions[level], right @ directions[level])
            for node in range(2**level - 1, 2 ** (level + 1) - 1):
                rows, links = members.pop(node), pairs.pop(node)
                mine, near, far = places[rows], np.minimum(ends[0][links], ends[1][links]), np.maximum(ends[0][links], ends[1][links])
                best = (-1.0, 0.0, 0.0, 0.0)
                for place in PLACES if len(mine) else ():
                    low, middle, high = np.quantile(mine, [place - SPILL, place, place + SPILL])
                    best = max(best, (float(((far <= high) | (near >= low)).mean()) if len(links) else 1.0, low, middle, high), key=lambda x: x[0])
                    if best[0] > 0.95:
                        break
                kept, low, middle, high = best
                if 0 <= kept < KEPT_TOGETHER and len(links) >= LEAST_PAIRS:
                    low = middle = high = np.inf  # all go left
                rights[node], lefts[node] = low, high
                members[2 * node + 1], members[2 * node + 2] = rows[mine <= middle], rows[mine > middle]
                pairs[2 * node + 1], pairs[2 * node + 2] = links[far <= high], links[near >= low]
        together = np.unique(np.concatenate([*pairs.values()]))
        met[together] = True
        trees.append((directions, lefts, rights))
        shares.append(len(together) / len(left) if len(left) else 0.9**depth)
        wanted = ceil(log(1 - RECALL) / log(1 - min(np.mean(shares), RECALL))) if np.mean(shares) else MAX_TREES
        if not depth or len(trees) >= MAX_TREES or (len(trees) >= wanted and (~met).sum() <= (1 - RECALL) * len(met)):
            return Forest(*map(np.stack, zip(*trees, strict=True)))


def close_pairs(distinct: DataFrame, probes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Probes and vectors close to them, out of all: two matrices, row by row."""
    width = probes.shape[1]
    units = probes / np.maximum(np.linalg.norm(probes, axis=1, keepdims=True), 1e-300)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch.column("vector"), width)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            cosines = units @ vectors.T
            probe, row = np.nonzero((cosines >= threshold) & (cosines < 1 - 1e-12))
            some = np.flatnonzero(np.arange(len(probe)) - np.searchsorted(probe, probe) < PARTNERS)
            yield pa.record_batch([pa.array(probe[some]), batch.column("vector").take(pa.array(row[some]))], ["probe", "vector"])

    found = distinct.select("vector").mapInArrow(find, f"probe long, vector {dict(distinct.dtypes)['vector']}")
    order = Window.partitionBy("probe").orderBy(F.xxhash64("vector"), "vector")
    found = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= PARTNERS).select("probe", "vector").toArrow()  # at most PROBES * PARTNERS rows
    if not found.num_rows:
        return np.zeros((0, width)), np.zeros((0, width))
    return probes[found.column("probe").to_numpy()], as_matrix(pa.concat_arrays(found.column("vector").chunks), width)


def _met_before(left: np.ndarray, right: np.ndarray, leaf: int) -> np.ndarray:
    """Whether two vectors, given by their padded lists of leaves, share a leaf with a lower number."""
    earlier = np.where((right >= 0) & (right < leaf), right, -2)
    return np.logical_or.reduce([(left[:, [k]] == earlier).any(axis=1) for k in range(left.shape[1])])


def link_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept) for every row: links join vectors with a cosine of at least ``threshold``.

    Equal vectors are compared once and all count as linked.  Null or zero
    vectors and those with null or non-finite components link with nothing.
    Shorter vectors count as filled up with zeros.  ``component_id`` is the
    smallest id reachable over links.  Rows that share an id share its links.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = rows.where(is_usable("vector"))
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    sample = sample_matrix(distinct, "vector", 1)
    width = max(sample.shape[1], distinct.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = np.pad(sample, ((0, 0), (0, width - sample.shape[1])))
    forest = grow_forest(sample, total, *close_pairs(distinct, sample[:PROBES], threshold))

    def leaf_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, n = np.unique(forest.leaves(as_matrix(batch.column("vector"), width))[1], return_counts=True)
            yield pa.record_batch([pa.array(leaf), pa.array(n)], ["leaf", "n"])

    blocks = np.ones(len(forest.directions) * 2 ** forest.directions.shape[1], np.int64)
    if forest.directions.shape[1] or total > BLOCK_ROWS:
        for x in distinct.select("vector").mapInArrow(leaf_sizes, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK_ROWS).collect():
            blocks[x.leaf] = ceil(x.n / BLOCK_ROWS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2_000):
                part = batch.slice(begin, 2_000)
                row, leaf = forest.leaves(as_matrix(part.column("vector"), width))
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(leaf))
                # In a large leaf each vector meets those of its own block and of every other one.
                times = blocks[leaf]
                own, other = np.repeat(part.column("draw").to_numpy()[row] % times, times), ragged(np.zeros_like(times), times)
                row, leaf = np.repeat(row, times), np.repeat(leaf, times)
                more = {"leaf": leaf, "own": own, "low": np.minimum(own, other), "high": np.maximum(own, other)}
                part = part.drop_columns(["draw"]).take(pa.array(row))
                for name, values in more.items():
                    part = part.append_column(name, pa.array(values))
                yield part.append_column("leaves", lists.take(pa.array(row)))

    def compare(table: pa.Table) -> pa.Table:
        leaf = table.column("leaf")[0].as_py()
        vectors = as_matrix(table.column("vector"), width)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        lists = table.column("leaves").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        leaves = np.full((len(sizes), sizes.max()), -1)
        leaves[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
        copies, ids = table.column("copies").to_numpy(), table.column("first")
        links, component = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        low, high, own = (table.column(c).to_numpy() for c in ("low", "high", "own"))
        inside = low[0] == high[0]
        lefts, rights = (component, component) if inside else (np.flatnonzero(own == low), np.flatnonzero(own == high))
        earlier = None
        for begin in range(0, len(lefts), 200):
            mine, others = lefts[begin : begin + 200], rights[begin if inside else 0 :]
            close = vectors[mine] @ vectors[others].T >= threshold
            if inside:
                close &= others > mine[:, None]
            a, b = np.nonzero(close)
            if not len(a):
                continue
            if len(a) > close.size / 50:  # a dense group: whole matrices are faster than single pairs
                if earlier is None:
                    names = np.unique(leaves[(leaves >= 0) & (leaves < leaf)])
                    earlier = np.zeros((len(vectors), len(names) + 1), np.float32)
                    at = np.searchsorted(names, leaves)
                    earlier[np.arange(len(vectors))[:, None], np.where((leaves >= 0) & (leaves < leaf), at, len(names))] = 1
                    earlier[:, -1] = 0
                new = (close & (earlier[mine] @ earlier[others].T == 0)).astype(np.float64)
                links[mine] += (new @ copies[others]).astype(np.int64)
                links[others] += (copies[mine] @ new).astype(np.int64)
                a, b = mine[a], others[b]
            else:
                a, b = mine[a], others[b]
                new = ~_met_before(leaves[a], leaves[b], leaf)
                links += np.bincount(a[new], copies[b[new]], len(links)).astype(np.int64) + np.bincount(b[new], copies[a[new]], len(links)).astype(np.int64)
            apart = component[a] != component[b]
            if apart.any():
                component = local_components(len(vectors), np.concatenate([a[apart], np.arange(len(vectors))]), np.concatenate([b[apart], component]))
        some = pa.array(np.flatnonzero((links > 0) | (component != np.arange(len(component)))))
        return pa.table({"id": ids.take(some), "to": ids.take(pa.array(component).take(some)), "links": pa.array(links).take(some)})

    kind, vector = (dict(rows.dtypes)[c] for c in ("id", "vector"))
    drawn = distinct.withColumn("draw", F.shiftrightunsigned(F.xxhash64("vector"), 1))
    placed = drawn.mapInArrow(place, f"vector {vector}, first {kind}, copies long, leaf long, own long, low long, high long, leaves array<long>")
    found = stored(placed.groupBy("leaf", "low", "high").applyInArrow(compare, f"id {kind}, to {kind}, links long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    groups = connected_components(found.selectExpr("id a", "to b")).withColumnsRenamed({"node": "first", "component": "group"})
    classes = distinct.join(counts, "first", "left").join(groups, "first", "left")
    classes = classes.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("group", "first").alias("component_id"))
    linked = usable.join(classes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~is_usable("vector")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("id") == F.col("component_id"))
