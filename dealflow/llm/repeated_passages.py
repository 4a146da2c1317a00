"""Removal of passages that occur more than once anywhere in a corpus.

Suffixes are sorted by induction.  Only some of them are sorted directly: those
that start at an anchor, the place in each stretch of ``WIDTH`` bytes whose next
``CORE`` bytes have the smallest hash.  Equal strings have their anchor at the
same place, so only suffixes with the same core need to meet.  Spark sorts them
on disk.  The order of the suffixes that start one byte earlier follows from
that order and the byte in front, and so on back to the far end of the string.
The length of the prefix that neighbours share is carried along, so strings that
occur twice are neighbours that share ``WIDTH`` bytes or more.

Texts travel in compressed blocks.  Cores that occur once, and surroundings that
are the same wherever their core occurs, are settled by their hashes and never
sorted.  If too many different surroundings share a core, they are divided by
longer cores, again and again, until each part is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import stored
from dealflow.llm.text import in_slices, ragged, raw_bytes

#: Bytes that must recur for a passage to go, and those of them that equal strings are first matched by.
WIDTH, CORE = 200, 64
#: Bytes of text in a block, and how many are hashed at once.
BLOCK_BYTES, CHUNK = 4 << 20, 1 << 20
#: Most suffixes with one core that are put in order together.
MOST_ALIKE = 1_000
#: Suffixes that a task puts in order at once.
ROWS = 8_000
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)
_REPEATED, _SORTED = 1, 2


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread keys evenly over 64 bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, and a number for each byte."""
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(CHUNK + WIDTH, x, np.uint64)), dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    return up, down, _mixed(np.arange(1, 257, dtype=np.uint64))


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(place, near, far, core, whole) for each stretch of strings with the same anchor.

    The strings of ``WIDTH`` bytes start ``near`` to ``far`` bytes before
    ``place``.  ``core`` and ``whole`` are hashes of the bytes that they all
    have and of all bytes that any of them has.
    """
    up, down, numbers = _powers()
    found = []
    for begin in range(0, max(len(data) - WIDTH + 1, 0), CHUNK):
        part = data[begin : begin + CHUNK + WIDTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[part] * up[: len(part)], dtype=np.uint64)])
        cores = _mixed((sums[CORE:] - sums[:-CORE]) * down[: len(sums) - CORE])
        least, reach = (cores & ~_PLACE) | np.arange(len(cores), dtype=np.uint64), 1
        while reach < WIDTH - CORE + 1:
            step = min(reach, WIDTH - CORE + 1 - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        starts = np.arange(len(least))
        ends = bounds[np.searchsorted(bounds, starts + begin, "right")]
        starts = starts[starts + begin + WIDTH <= ends]
        if not len(starts):
            continue
        place = (least[starts] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        place, first, last = place[first], starts[first], starts[last]
        near, far = place - last, place - first
        whole = _mixed((sums[last + WIDTH] - sums[first]) * down[first] + (near * 256 + far).astype(np.uint64))
        found.append((place + begin, near, far, _mixed(cores[place]), whole))  # anchors have small hashes, which alone would fill few shards
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


_STRETCH = np.dtype([("place", np.int32), ("near", np.uint8), ("far", np.uint8), ("pair", np.int32)])
_PAIR = np.dtype([("core", np.uint64), ("whole", np.uint64), ("times", np.uint8)])


def coded_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of ``docs`` (id, text): a row of shard -1 with texts and stretches, and rows with their distinct hashes for the shards."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in in_slices(batches, "text", BLOCK_BYTES):
            text, bounds = raw_bytes(part.column("text"))
            place, near, far, core, whole = anchors(np.frombuffer(text, np.uint8), bounds)
            order = np.lexsort((whole, core))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(core[order]) != 0) | (np.diff(whole[order]) != 0)
            first = np.flatnonzero(new)
            stretches, pairs = np.zeros(len(order), _STRETCH), np.zeros(len(first), _PAIR)
            stretches["place"], stretches["near"], stretches["far"] = place, near, far
            stretches["pair"][order] = np.cumsum(new) - 1
            pairs["core"], pairs["whole"] = core[order][first], whole[order][first]
            pairs["times"] = np.minimum(np.diff(np.append(first, len(order))), 2)
            shard = ((pairs["core"] >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            asked, at = np.unique(shard, return_index=True)
            sent = [x.tobytes() for x in np.split(pairs, at[1:])] if len(at) else []
            none = [None] * len(sent)
            yield pa.record_batch(
                [
                    pa.array([block] * (1 + len(sent))),
                    pa.array([-1, *asked.tolist()], pa.int32()),
                    pa.array([part.column("id").to_pylist(), *none], pa.list_(part.schema.field("id").type)),
                    pa.array([bounds.tobytes(), *none], pa.binary()),
                    pa.array([pa.compress(text, "zstd", asbytes=True), *none], pa.binary()),
                    pa.array([stretches.tobytes(), *sent], pa.binary()),
                ],
                ["block", "shard", "ids", "bounds", "texts", "found"],
            )
            block += 1

    return docs.mapInArrow(apply, f"block long, shard int, ids array<{docs.schema['id'].dataType.simpleString()}>, bounds binary, texts binary, found binary")


def settle(table: pa.Table) -> pa.Table:
    """(block, shard, codes) for the distinct hashes that blocks have sent to one shard.

    ``_REPEATED`` tells that a stretch occurs as it stands more than once,
    ``_SORTED`` that other stretches have its core and that this block's copy
    is to be sorted among them.
    """
    table = table.sort_by("block")
    sent = [np.frombuffer(x, _PAIR) for x in table.column("found").to_pylist()]
    pairs = np.concatenate(sent)
    order = np.lexsort((pairs["whole"], pairs["core"]))
    core, whole = pairs["core"][order], pairs["whole"][order]
    new_core = np.diff(core, prepend=~core[:1]) != 0
    first = np.flatnonzero(new_core | (np.diff(whole, prepend=~whole[:1]) != 0))
    lengths = np.diff(np.append(first, len(order)))
    repeated = np.add.reduceat(pairs["times"][order].astype(np.int64), first) > 1
    group = np.cumsum(new_core[first]) - 1
    contested = np.bincount(group)[group] > 1
    codes = np.zeros(len(order), np.uint8)
    codes[order] = np.repeat(repeated * _REPEATED, lengths)
    codes[order[first]] |= (contested * _SORTED).astype(np.uint8)
    answers = np.split(codes, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table({"block": table.column("block"), "shard": table.column("shard"), "codes": pa.array([x.tobytes() for x in answers], pa.binary())})


def _codes(answers: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(answers.sort_by("shard").column("codes").to_pylist()), np.uint8)


def to_sort(block: pa.Table, answers: pa.Table) -> pa.Table:
    """The block's stretches that must be sorted, as bytes to the left and right of their anchor."""
    stretches, codes = np.frombuffer(block.column("found")[0].as_py(), _STRETCH), _codes(answers)
    pair, at = np.unique(stretches["pair"], return_index=True)
    chosen = codes[pair] & _SORTED > 0
    pair, at = pair[chosen], stretches[at[chosen]]
    bounds = np.frombuffer(block.column("bounds")[0].as_py(), np.int64)
    text = pa.decompress(block.column("texts")[0].as_py(), int(bounds[-1]), "zstd", asbytes=True) if len(pair) else b""
    place, near, far = (at[x].astype(np.int64).tolist() for x in ("place", "near", "far"))
    return pa.table(
        {
            "block": pa.array(np.full(len(pair), block.column("block")[0].as_py())),
            "pair": pa.array(pair),
            "near": pa.array(near, pa.int32()),
            "far": pa.array(far, pa.int32()),
            "repeated": pa.array(codes[pair] & _REPEATED > 0),
            "before": pa.array([text[p - f : p] for p, f in zip(place, far, strict=True)], pa.binary()),
            "after": pa.array([text[p : p - n + WIDTH] for p, n in zip(place, near, strict=True)], pa.binary()),
        }
    )


def divided(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Halve what shares a core with more than ``MOST_ALIKE`` others until nothing does; (what is left to sort, answers found on the way).

    Strings that start up to half of ``span`` bytes before the anchor stay with
    it; for the others the anchor moves back.  Each half has a longer core.
    The last halves are single strings, of which equal ones are one.
    """
    suffixes = suffixes.withColumn("span", F.lit(WIDTH - CORE)).withColumn("shift", F.lit(0)).withColumn("core", F.substring("after", 1, CORE))
    ready, answers = [], []
    while True:
        large = suffixes.groupBy("core", "span").count().where(F.col("count") > MOST_ALIKE).select("core", "span")
        large = stored(large, "common-cores")
        if large.isEmpty():
            break
        ready.append(suffixes.join(large, ["core", "span"], "left_anti"))
        parts = suffixes.join(large, ["core", "span"], "left_semi").withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
        back = F.when(F.col("half") == 1, F.floor(F.col("span") / 2).cast("int") + 1).otherwise(0)
        parts = parts.withColumn("back", back).withColumn("rest", F.when(F.col("half") == 1, F.col("span") - back).otherwise(F.floor(F.col("span") / 2).cast("int")))
        low, high = F.greatest(F.col("near") - F.col("back"), F.lit(0)), F.least(F.col("far") - F.col("back"), F.col("rest"))
        parts = parts.withColumn("low", low).withColumn("high", high).where("low <= high")
        moved = F.concat(F.expr("substring(before, far - back + 1, back)"), "after")
        parts = parts.withColumn("moved", moved).withColumn("left", F.expr("substring(before, far - back - high + 1, high)"))
        parts = parts.select(
            "block", "pair", F.col("low").alias("near"), F.col("high").alias("far"), "repeated", F.col("left").alias("before"),
            F.expr(f"substring(moved, 1, {WIDTH} - low)").alias("after"), F.col("rest").alias("span"), (F.col("shift") + F.col("back")).alias("shift"),
        )
        parts = stored(parts.withColumn("core", F.expr(f"substring(after, 1, {WIDTH} - span)")).withColumn("whole", F.md5(F.concat("before", "after"))), "divided-suffixes")
        same = ["core", "span", "near", "far", "whole"]
        kinds = parts.groupBy(*same).agg((F.max("repeated") | (F.count("*") > 1)).alias("known"), F.min(F.struct("block", "pair")).alias("one"))
        parts = stored(parts.join(kinds, same), "counted-suffixes")
        answers.append(parts.where("known and not repeated").select("block", "pair", (F.col("near") + F.col("shift")).alias("low"), (F.col("far") + F.col("shift")).alias("high")))
        suffixes = parts.where(F.struct("block", "pair") == F.col("one")).withColumn("repeated", F.col("known")).drop("known", "one", "whole")
    for part in ready:
        suffixes = suffixes.unionByName(part)
    none = suffixes.sparkSession.createDataFrame([], "block long, pair int, low int, high int")
    for part in answers:
        none = none.unionByName(part)
    return suffixes, none


def _matrix(rows: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Binary values as rows of bytes, filled up with zeros."""
    data, bounds = raw_bytes(rows)
    lengths, out = np.diff(bounds), np.zeros((len(rows), width), np.uint8)
    place = ragged(np.zeros_like(lengths), lengths)
    out[np.repeat(np.arange(len(rows)), lengths), np.repeat(lengths, lengths) - 1 - place if backwards else place] = np.frombuffer(data, np.uint8)
    return out


def _least(levels: list[np.ndarray], before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The least value in (before, at], from minima over 1, 2, 4, ... values."""
    power = np.frexp(at - before)[1] - 1
    table = np.stack(levels)
    return np.minimum(table[power, before + 1], table[power, at + 1 - (1 << power)])


def induce(group: np.ndarray, near: np.ndarray, far: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes sorted by group and ``after``: the first and last distance at which a string occurs in another row, or WIDTH and -1.

    ``before`` has the bytes in front, the nearest first.  Row i owns the
    strings that start ``near[i]`` to ``far[i]`` bytes before the suffix.
    """
    low, high = np.full(len(group), WIDTH), np.full(len(group), -1)
    shared = np.zeros(len(group), np.int32)  # bytes that a row has in common with the one before it
    differs = np.concatenate([after[1:] != after[:-1], np.ones((max(len(group) - 1, 0), 1), bool)], axis=1)
    shared[1:] = np.where(group[1:] == group[:-1], differs.argmax(axis=1), 0)
    order = np.arange(len(group))
    for distance in range(int(far.max(initial=-1)) + 1):
        left = np.flatnonzero(far[order] >= distance)
        shared, order = np.minimum.reduceat(shared[: left[-1] + 1], np.append(0, left[:-1] + 1)), order[left]
        owners = np.flatnonzero(near[order] <= distance)
        if len(owners):
            same = np.minimum.reduceat(shared[: owners[-1] + 1], np.append(0, owners[:-1] + 1)) >= WIDTH
            same[0] = False
            same[:-1] |= same[1:]
            rows = order[owners[same]]
            low[rows], high[rows] = np.minimum(low[rows], distance), distance
        byte = before[order, distance] if distance < before.shape[1] else np.zeros(len(order), np.uint8)
        moved = np.argsort(byte, kind="stable")
        moved = moved[np.argsort(group[order[moved]].astype(np.uint16), kind="stable")]
        levels, reach = [shared], 1
        while reach < MOST_ALIKE:
            longer = levels[-1].copy()
            longer[:-reach] = np.minimum(longer[:-reach], levels[-1][reach:]) if reach < len(longer) else longer[:-reach]
            levels.append(longer)
            reach *= 2
        kin = np.flatnonzero((np.diff(group[order[moved]]) == 0) & (np.diff(byte[moved].astype(np.int16)) == 0)) + 1
        longer = np.zeros(len(order), np.int32)
        longer[kin] = _least(levels, moved[kin - 1], moved[kin]) + 1
        shared, order = longer, order[moved]
    return low, high


def _sorted_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, low, high) for a stream of suffixes in the order of their cores and of what follows."""

    def answer(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = {name: pa.concat_arrays([x.column(name) for x in parts]) for name in parts[0].schema.names}
        block, pair, near, far, shift, kind = (rows[x].to_numpy() for x in ("block", "pair", "near", "far", "shift", "kind"))
        low, high = induce(kind, near, far, _matrix(rows["before"], WIDTH - CORE, backwards=True), _matrix(rows["after"], WIDTH))
        told = (high >= 0) & ~rows["repeated"].to_numpy(zero_copy_only=False)
        values = block[told], pair[told], (low + shift)[told].astype(np.int32), (high + shift)[told].astype(np.int32)
        return pa.record_batch([pa.array(x) for x in values], ["block", "pair", "low", "high"])

    held, kinds, last = [], 0, None
    for batch in batches:
        cores = batch.column("core").to_pylist()
        spans = batch.column("span").to_pylist()
        keys = list(zip(cores, spans, strict=True))
        new = np.fromiter((a != b for a, b in zip(keys, [last, *keys[:-1]], strict=True)), bool, len(keys))
        kind, last = kinds + np.cumsum(new), keys[-1] if keys else last
        batch = pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind)], [*batch.schema.names, "kind"])
        kinds = int(kind[-1]) if len(kind) else kinds
        cut = np.flatnonzero(new)
        if len(cut) and sum(x.num_rows for x in held) + cut[-1] >= ROWS:
            yield answer([*held, batch.slice(0, int(cut[-1]))])
            held, batch = [], batch.slice(int(cut[-1]))
        held.append(batch)
    if sum(x.num_rows for x in held):
        yield answer(held)


def cut_texts(block: pa.Table, answers: pa.Table) -> pa.Table:
    """(id, n_bytes, spans, kept) for the texts of a block."""
    settled = answers.filter(answers.column("codes").is_valid())
    stretches, codes = np.frombuffer(block.column("found")[0].as_py(), _STRETCH), _codes(settled)
    near, far = np.full(len(codes), WIDTH), np.full(len(codes), -1)
    sorted_ones = answers.filter(answers.column("codes").is_null())
    pair = sorted_ones.column("pair").to_numpy()
    np.minimum.at(near, pair, sorted_ones.column("low").to_numpy())
    np.maximum.at(far, pair, sorted_ones.column("high").to_numpy())
    pair, place = stretches["pair"], stretches["place"].astype(np.int64)
    repeated = codes[pair] & _REPEATED > 0
    begin = place - np.where(repeated, stretches["far"], far[pair])
    end = place - np.where(repeated, stretches["near"], near[pair]) + WIDTH
    gone = repeated | (far[pair] >= 0)
    begin, end = begin[gone], end[gone]

    bounds = np.frombuffer(block.column("bounds")[0].as_py(), np.int64)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    text = np.searchsorted(bounds, begin, "right") - 1
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] > end[:-1]) | (np.diff(text) != 0)
    first = np.flatnonzero(new)
    begin, end, text = begin[first], end[np.append(first[1:], len(new)) - 1] if len(first) else end, text[first]

    whole = pa.decompress(block.column("texts")[0].as_py(), int(bounds[-1]), "zstd", asbytes=True)
    kept = b"".join(whole[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(whole)], strict=True))
    sizes = np.diff(bounds)
    left = sizes - np.bincount(text, end - begin, len(sizes)).astype(np.int64)
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(sizes))))
    spans = pa.StructArray.from_arrays([pa.array(begin - bounds[text]), pa.array(end - bounds[text])], ["start", "end"])
    return pa.table(
        {
            "id": block.column("ids").combine_chunks().flatten(),
            "n_bytes": pa.array(sizes),
            "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, np.cumsum(left)).astype(np.int32)), pa.py_buffer(kept)]),
        }
    )


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept) for every row of ``docs``: texts without the bytes of strings that occur twice.

    A byte goes if any string of ``WIDTH`` bytes around it also starts anywhere
    else in the corpus, in the same text too.  ``spans`` has the removed runs
    as byte offsets, ``kept`` the UTF-8 bytes that are left, which may begin or
    end within a character.  Null texts count as empty, and short texts stay as
    they are.  Rows that are repeated lose all of a text of ``WIDTH`` bytes or
    more.  Long texts are hashed piece by piece, none is cut.  Null and repeated
    ids are no matter.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    coded = stored(coded_blocks(docs, max(64, ceil(size / (16 << 20)))), "text-blocks")
    blocks = coded.where("shard = -1").select("block", "ids", "bounds", "texts", "found").groupBy("block")
    sent = coded.where("shard >= 0").select("block", "shard", "found")
    settled = stored(sent.groupBy("shard").applyInArrow(settle, "block long, shard int, codes binary"), "settled-hashes")

    schema = "block long, pair int, near int, far int, repeated boolean, before binary, after binary"
    suffixes = stored(blocks.cogroup(settled.groupBy("block")).applyInArrow(to_sort, schema), "suffixes")
    suffixes, answers = divided(suffixes)
    in_order = suffixes.repartition("core", "span").sortWithinPartitions("core", "span", "after")
    answers = answers.unionByName(in_order.mapInArrow(_sorted_answers, "block long, pair int, low int, high int"))
    answers = settled.unionByName(answers, allowMissingColumns=True)
    kind = docs.schema["id"].dataType.simpleString()
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(cut_texts, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
