"""Near-duplicate documents by SimHash fingerprints, compared bit by bit in slices.

A fingerprint has 64 bits.  Two that differ in at most r bits agree in whole
on at least b - r of any b bands, so comparing only fingerprints that share
such bands loses no pair.  Inside a bucket the fingerprints lie as bit planes:
one 64-bit word holds the same bit of 64 of them, and counters made of such
words add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.components import connected_components, local_components
from dealflow.llm.tables import stored
from dealflow.llm.text import PART_BYTES, in_slices, ragged, raw_bytes, word_spans

SEED = 42
#: Rows of a bucket that are compared at once; larger buckets are split into pairs of such chunks.
CHUNK = 1024
#: Bucket rows in one group handed to Python.
GROUP_ROWS = 50_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: For each byte value, its eight bits spread over the eight bytes of a word.
_SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)).ravel()


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` words in each text, and where each text's hashes start."""
    whole, bounds = raw_bytes(texts)
    data = np.frombuffer(whole.translate(_LOWER), np.uint8)
    starts, ends = word_spans(data, bounds)
    place = np.cumsum(ends - starts + 1)
    spaced = np.full(int(place[-1]) if len(place) else 0, 32, np.uint8)
    spaced[ragged(place - (ends - starts) - 1, ends - starts)] = data[ragged(starts, ends - starts)]
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    begin = ragged(first[:-1], shingles)
    last = np.minimum(begin + width, np.repeat(first[1:], shingles)) - 1
    joined, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    spans = zip((place - (ends - starts) - 1)[begin].tolist(), (place - 1)[last].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(begin))
    return hashes, np.concatenate([[0], np.cumsum(shingles)])


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint for each text: a bit is set if it is set in over half the text's hashes."""
    counts = np.diff(bounds)
    parts = -(-counts // 255)  # the eight sums in a word stay below 256
    part = ragged(np.zeros_like(parts), parts)
    begin = np.repeat(bounds[:-1], parts) + 255 * part
    owner = np.concatenate([[0], np.cumsum(parts)])
    prints = np.zeros(len(counts), np.uint64)
    if not len(begin):
        return prints
    filled = counts > 0
    for byte, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        sums = np.add.reduceat(_SPREAD[column], begin).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(sums, owner[:-1][filled], axis=0, dtype=np.int64)
        bits = np.packbits(2 * total > counts[filled, None], axis=1, bitorder="little").ravel().astype(np.uint64)
        prints[filled] |= bits << np.uint64(8 * byte)
    return prints


def fingerprints(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """(id, fingerprint as a signed long) per row; a text without words has fingerprint 0."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text", PART_BYTES):
            prints = majority_bits(*shingle_hashes(part.column("text"), width))
            yield pa.record_batch([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(apply, f"id {kind}, fingerprint long")


def close_pairs(group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of the same group within ``radius`` bits; ``group`` is sorted.

    Every fingerprint meets each block of 64 of its group.  A block is given
    up as soon as all its distances exceed the radius.
    """
    n, word = len(prints), np.uint64
    firsts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(firsts, n))
    rank = ragged(np.zeros_like(sizes), sizes)
    blocks_of = -(-sizes // 64)
    block = np.repeat(np.cumsum(blocks_of) - blocks_of, sizes) + rank // 64
    starts = np.flatnonzero(rank % 64 == 0)
    lane = (rank % 64).astype(word)
    planes = [np.bitwise_or.reduceat(((prints >> word(p)) & word(1)) << lane, starts) for p in range(64)]
    held = np.bitwise_or.reduceat(word(1) << lane, starts)
    later = np.repeat(np.cumsum(blocks_of), sizes) - block  # blocks from a row's own to its group's last
    ends = np.cumsum(later)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + 10_000, "right")))
        row = np.repeat(np.arange(begin, end), later[begin:end])
        at = ragged(block[begin:end], later[begin:end])
        mine = at == block[row]
        far = ~held[at] | np.where(mine, (word(2) << lane[row]) - word(1), word(0))  # empty lanes, itself and those before it
        counters = [np.zeros(len(row), word) for _ in range(radius.bit_length())]
        for p in range(64):
            carry = planes[p][at] ^ (word(0) - ((prints[row] >> word(p)) & word(1)))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            far = far | carry
            if p % 8 == 7:
                above, equal = far, ~word(0)
                for k in reversed(range(len(counters))):
                    if radius >> k & 1:
                        equal = equal & counters[k]
                    else:
                        above, equal = above | (equal & counters[k]), equal & ~counters[k]
                far = above
                alive = far != ~word(0)
                if alive.sum() < 0.7 * len(alive) or p == 63:
                    row, at, far, counters = row[alive], at[alive], far[alive], [c[alive] for c in counters]
        near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        item, other = np.nonzero(near)
        yield row[item], starts[at[item]] + other
        begin = end


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` bits into their components."""
    total = prints.count()
    bands = radius + 1
    while bands < 2 * radius + 2 and total >> (64 * (bands - radius) // bands) > 4 * CHUNK:
        bands += 1  # more agreeing bands: smaller buckets, more of them
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(bands), bands - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("band", "key")
    rows = prints.select("fingerprint", keys)
    large = rows.groupBy("band", "key").count().where(F.col("count") > CHUNK)
    rows = rows.join(large, ["band", "key"], "left").withColumn("chunks", F.ceil(F.coalesce("count", F.lit(1)) / CHUNK).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "chunks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr("if(chunks = 1, array(0), filter(sequence(0, chunks - 1), x -> x <> own))")))
    bucket = F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other"))
    groups = ceil((total * len(masks) + 1) / GROUP_ROWS)

    def apply(table: pa.Table) -> pa.Table:
        bucket, values = (table.column(c).to_numpy() for c in ("bucket", "fingerprint"))
        order = np.argsort(bucket, kind="stable")
        bucket, values = bucket[order], values[order]
        left, right = [], []
        for a, b in close_pairs(bucket, values.view(np.uint64), radius):
            low = local_components(len(values), a, b)
            moved = np.flatnonzero(low != np.arange(len(values)))
            left.append(values[moved])
            right.append(values[low[moved]])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    rows = rows.select("fingerprint", bucket.alias("bucket")).withColumn("group", F.pmod("bucket", F.lit(groups)))
    return rows.groupBy("group").applyInArrow(apply, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4, radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over such links.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Rows with a
    null id get their group's smallest id that isn't null.  Repeated rows stay.
    """
    prints = stored(fingerprints(docs, id_column, text_column, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, text_column: str = "text", width: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates.

    The numbered rows are stored, as another reading could number them otherwise.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    first = near_duplicates(numbered, "_row", text_column, width, radius).where("id = component_id").selectExpr("id _row")
    return numbered.join(first, "_row", "left_semi").drop("_row")
