"""Text quality from interpolated modified Kneser-Ney models of trusted text.

Two models of the same kind count all trusted documents.  One reads characters
as a few dozen symbols in runs of four and tells how likely a word's spelling
is.  The other counts every pair of words and tells how much the word before
makes a word likelier.  A word that only repeats the one before it is a symbol of
its own.  Documents whose perplexity for each symbol lies above what nearly all
trusted documents of their language and length show are turned down.

The table of symbols has a fixed size.  Words and pairs grow with the text and are
never in one place: shards hold them.  What the pairs of a text add to its cost is
a sum over its terms, which are its pairs and the words that others follow.  So
blocks of texts send their terms to the shards, and only sums for each text come
back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import BROADCAST_ROWS, sparing, stored, stored_lean, with_lookup
from dealflow.llm.text import PART_BYTES, in_slices, ragged, raw_bytes, word_spans

#: Symbols: a-z; other letters in eight classes; and those named here.
_CAPITAL, _DIGIT, _BLANK, _LINE, _STOP, _COMMA, _MARK, _SIGN, _AGAIN, _NONE = range(34, 44)
SIZE, ORDER = 44, 4
#: Bits of the hashes that stand for words and pairs: among a billion pairs, one new pair in 280,000 is taken for another.
KEY_BITS = 48
#: Shards have about so many symbols of trusted text each, and there are a few for small tables.
SHARD_SYMBOLS, FEW_SHARDS = 8_000_000, 8
#: Texts are judged in a pass for every so many shards, up to the most: what one pass shuffles is gone before the next.
PASS_SHARDS, PASSES = 5, 4
#: Words that are counted, terms that are asked for, and texts that are judged together.
BLOCK_WORDS, BLOCK_TEXTS = 1_000_000, 1 << (64 - KEY_BITS)
#: About so many of the commonest terms are known to every task and needn't be asked for.
COMMON = 1 << 20
#: Share of trusted documents that stays below the threshold, and how many it takes to set one.
QUANTILE, ENOUGH = 0.995, 200
#: Room above that perplexity.
MARGIN = 1.05
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Stands before the first word of a text.
_START = np.uint64(1)


def _symbol_table() -> np.ndarray:
    table = np.full(256, _SIGN, np.uint8)
    for symbols, code in (("0123456789", _DIGIT), (" \t\v\f", _BLANK), ("\r\n", _LINE), (".", _STOP), (",", _COMMA), ("!?;:'\"()-", _MARK)):
        table[[ord(x) for x in symbols]] = code
    table[ord("A") : ord("Z") + 1] = _CAPITAL
    table[ord("a") : ord("z") + 1] = np.arange(26)
    table[0x80:0xC0] = 26 + np.arange(64) % 8  # the last byte of other letters
    table[0xC0:] = _NONE  # first bytes; the letter is told by the rest
    return table


_SYMBOLS = _symbol_table()


class Reading(NamedTuple):
    """Texts as bytes with their bounds, the first byte and end of each word, all symbols, and how many of them come before each byte."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    place: np.ndarray


def read(texts: pa.Array) -> Reading:
    """Find the words and symbols of all texts."""
    whole, bounds = raw_bytes(texts)
    data = np.frombuffer(whole, np.uint8)
    codes = _SYMBOLS[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1 if len(data) else np.zeros(0, np.int64)
    codes[second[data[second] < 0x9F]] = _CAPITAL  # À to Þ
    starts, ends = word_spans(data, bounds)
    lengths = ends - starts
    same = np.flatnonzero((lengths[1:] == lengths[:-1]) & (data[starts[1:]] == data[starts[:-1]])) + 1
    same = same[~np.isin(starts[same], bounds)]
    if len(same):
        differs = data[ragged(starts[same], lengths[same])] != data[ragged(starts[same - 1], lengths[same])]
        same = same[np.add.reduceat(differs, np.cumsum(lengths[same]) - lengths[same]) == 0]
        before = ends[same - 1]  # the white space between both is part of the repetition
        codes[ragged(before, ends[same] - before)] = _NONE
        codes[starts[same]] = _AGAIN
    kept = codes != _NONE
    return Reading(data, bounds, starts, ends, codes[kept], np.concatenate([[0], np.cumsum(kept)]))


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in one array, and where each text's symbols start (and the last one's end)."""
    found = read(texts)
    return found.codes, found.place[found.bounds]


def runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each symbol, the number of the run of ``ORDER`` symbols that it ends; a text starts after line ends."""
    padded = np.insert(codes, np.repeat(bounds[:-1], ORDER - 1), _LINE).astype(np.int32)
    number = np.zeros(len(padded), np.int32)
    for back in range(ORDER):
        number[back:] += padded[: len(padded) - back] * SIZE**back
    return number[np.arange(len(codes)) + (ORDER - 1) * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))]


def discounts(have: list[int] | np.ndarray) -> np.ndarray:
    """What counts of none, one, two and more give up, from how many things were counted once, twice, three and four times."""
    share = have[0] / max(have[0] + 2 * have[1], 1)
    return np.array([0.0] + [min(max(k - (k + 1) * share * have[k] / max(have[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3)])


def log_costs(counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Minus the natural log of each symbol's probability after those before it, for counts of all runs of ``order``.

    Each order discounts counts of one, two and more by their own amounts and
    gives what is freed to the next lower order, which counts in how many
    contexts a run occurs.
    """
    size = round(len(counts) ** (1 / order))
    orders = [counts.reshape([size] * order).astype(np.float64)]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0).astype(np.float64))
    model = np.full(size, 1 / size)
    for count in reversed(orders):
        off = discounts([(count == k).sum() for k in range(1, 5)])
        freed = off[np.minimum(count, 3).astype(np.int64)]
        total = count.sum(axis=-1, keepdims=True)
        left = np.where(total > 0, freed.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
        model = (count - freed) / np.maximum(total, 1) + left * model
    return -np.log(model).astype(np.float32).ravel()


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread keys evenly over ``KEY_BITS`` bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (keys ^ (keys >> np.uint64(31))) >> np.uint64(64 - KEY_BITS)


def word_keys(found: Reading) -> np.ndarray:
    """A hash of each word's bytes."""
    lengths = found.ends - found.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER))
    values = (found.data[ragged(found.starts, lengths)] + np.uint64(1)) * powers[ragged(np.zeros_like(lengths), lengths)]
    return _mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def word_pairs(found: Reading) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, the word before it, itself, and the number of its text."""
    first = np.searchsorted(found.starts, found.bounds)
    words = word_keys(found)
    before = np.roll(words, 1)
    before[first[:-1][np.diff(first) > 0]] = _START
    return before, words, np.repeat(np.arange(len(first) - 1), np.diff(first))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each pair of words."""
    return _mixed(before * _MULTIPLIER + words)


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 with their first bytes together, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as the steps between them."""
    return packed(np.diff(keys, prepend=keys.dtype.type(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _by_shard(keys: np.ndarray, shards: int) -> list[slice]:
    """Where each shard's keys are among sorted ones: every shard has a range of all possible keys."""
    edges = np.searchsorted(keys, np.array([(k << KEY_BITS) // shards for k in range(shards + 1)], np.uint64))
    return [slice(*x) for x in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[k] for x in rows], field.type) for k, field in enumerate(schema)], schema=schema)


_PARTS = pa.list_(pa.binary())
_COUNTED = pa.schema([("shard", pa.int32()), ("source", pa.int32()), ("parts", _PARTS), ("have", pa.list_(pa.int64()))])
_COUNTED_SQL = "shard int, source int, parts array<binary>, have array<long>"


def count_runs(docs: DataFrame) -> dict[int, np.ndarray]:
    """The counts of all runs of symbols for each fold of ``docs`` (text, fold)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for part in in_slices(batches, "text", PART_BYTES):
            folds = part.column("fold").to_numpy()
            for fold in np.unique(folds).tolist():
                total = totals.setdefault(fold, np.zeros(SIZE**ORDER, np.int64))
                total += np.bincount(runs(*symbols(part.column("text").filter(pa.array(folds == fold)))), minlength=len(total))
        for fold, total in totals.items():
            for k, x in enumerate(np.array_split(total, SIZE)):
                yield pa.record_batch([pa.array([fold]), pa.array([k]), pa.array([packed(x)], pa.binary())], ["fold", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpacked(x) for x in table.column("counts").to_pylist())
        return table.slice(0, 1).set_column(2, "counts", pa.array([packed(total)], pa.binary()))

    schema = "fold long, part long, counts binary"
    with sparing(docs.sparkSession):
        found = docs.mapInArrow(count, schema).groupBy("fold", "part").applyInArrow(add, schema).collect()  # SIZE rows for each fold
    totals = {x.fold: np.zeros(SIZE**ORDER, np.int64) for x in found}
    for x in found:
        np.array_split(totals[x.fold], SIZE)[x.part][:] = unpacked(x.counts)
    return totals


def _low_counts(counts: np.ndarray) -> list[int]:
    """For each row, how many counts are one, two, three, four and any, and their sum."""
    return [int(n) for x in counts for n in (*((x == k).sum() for k in range(1, 5)), (x > 0).sum(), x.sum())]


def _pair_rows(before: np.ndarray, words: np.ndarray, numbers: np.ndarray, shards: int) -> Iterator[tuple]:
    """Each shard's distinct pairs with their sums of both rows of ``numbers``: a list of words, and places in it."""
    keys = pair_keys(before, words)
    order = np.argsort(keys)
    keys = keys[order]
    first_of = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    numbers = np.stack([np.add.reduceat(x[order], first_of, dtype=np.int64) for x in numbers])
    keys, at = keys[first_of], order[first_of]
    del order  # large
    for shard, part in enumerate(_by_shard(keys, shards)):
        if part.start < part.stop:
            own, codes = np.unique(np.concatenate([before[at[part]], words[at[part]]]), return_inverse=True)
            first, second = codes.reshape(2, -1)
            place = np.lexsort((second, first))
            counts = numbers[:, part][:, place]
            yield shard, shard, [_steps(own), _steps(first[place]), packed(second[place]), *map(packed, counts)], _low_counts(_halves_and_all(counts))


def _halves_and_all(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([counts, counts.sum(axis=0, keepdims=True)])


def _pairs_of(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, places of the first and second word of each pair, and both counts."""
    return _keys(parts[0]), _keys(parts[1]).view(np.int64), unpacked(parts[2]).view(np.int64), np.stack([unpacked(x).view(np.int64) for x in parts[3:]])


def count_pairs(docs: DataFrame, shards: int) -> DataFrame:
    """(shard, source, parts, have): all pairs of words in ``docs`` (text, fold) with their counts in fold 0 and 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for part in in_slices(batches, "text", PART_BYTES):
            before, words, text = word_pairs(read(part.column("text")))
            held.append((before, words, part.column("fold").to_numpy()[text]))
            if sum(len(x[0]) for x in held) >= BLOCK_WORDS:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before, words, fold = map(np.concatenate, zip(*held, strict=True))
        return _rows(list(_pair_rows(before, words, np.stack([fold == 0, fold == 1]), shards)), _COUNTED)

    def add(table: pa.Table) -> pa.Table:
        found = [_pairs_of(x) for x in table.column("parts").to_pylist()]
        before, words = (np.concatenate([x[0][x[k]] for x in found]) for k in (1, 2))
        numbers = np.concatenate([x[3] for x in found], axis=1)
        del found  # large
        return pa.Table.from_batches([_rows(list(_pair_rows(before, words, numbers, shards)), _COUNTED)])

    return stored_lean(docs.mapInArrow(count, _COUNTED_SQL).groupBy("shard").applyInArrow(add, _COUNTED_SQL), "word-pairs")


def count_words(pairs: DataFrame, shards: int) -> DataFrame:
    """(shard, source, parts, have): what the shards of ``pairs`` need to know of their words.

    For both folds and for all, a word has the number of different words before
    it, how often any word follows, and how many different words follow once,
    twice and more often.  Each shard adds these up for its range of words.  It
    keeps a row of its own, with source -1, and answers all shards that hold
    pairs with these words; ``source`` is then the range of words.
    """

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, parts in zip(batch.column("shard").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                words, first, second, counts = _pairs_of(parts)
                sums = []
                for n in _halves_and_all(counts):
                    sums += [np.bincount(second, n > 0, len(words)), np.bincount(first, n, len(words))]
                    sums += [np.bincount(first, np.minimum(n, 3) == k, len(words)) for k in (1, 2, 3)]
                sums = np.stack(sums).astype(np.int64)
                yield _rows([(k, shard, [_steps(words[x]), packed(sums[:, x].ravel())], []) for k, x in enumerate(_by_shard(words, shards)) if x.start < x.stop], _COUNTED)

    def add(table: pa.Table) -> pa.Table:
        shard, parts = table.column("shard")[0].as_py(), table.column("parts").to_pylist()
        asked = [_keys(x[0]) for x in parts]
        words, same = np.unique(np.concatenate(asked), return_inverse=True)
        given = np.concatenate([unpacked(x[1]).reshape(15, -1) for x in parts], axis=1)
        total = np.stack([np.bincount(same, x, len(words)) for x in given]).astype(np.int64)
        rows = [(shard, -1, [_steps(words), packed(total.ravel())], _low_counts(total[::5]))]
        rows += [(source, shard, [packed(total[:, np.searchsorted(words, x)].ravel())], []) for source, x in zip(table.column("source").to_pylist(), asked, strict=True)]
        return pa.Table.from_batches([_rows(rows, _COUNTED)])

    return stored_lean(pairs.mapInArrow(tell, _COUNTED_SQL).groupBy("shard").applyInArrow(add, _COUNTED_SQL), "word-counts")


def _low_sums(counted: DataFrame) -> np.ndarray:
    """The sums of ``have``: a row for each fold and one for all."""
    found = counted.where(F.size("have") > 0).agg(*[F.sum(F.col("have")[k]) for k in range(18)]).first()
    return np.array([x or 0 for x in found], np.float64).reshape(3, 6)


def term_costs(pairs: DataFrame, words: DataFrame, have: np.ndarray, have_words: np.ndarray) -> DataFrame:
    """(shard, keys, used, costs_0, costs_1, costs_2): what terms add to a text's cost, by the counts of each fold and (2) of all.

    A word costs what a new word after it costs more than elsewhere: minus the
    log of the share that the discounts free.  A pair that was counted takes
    that back and more.  New terms cost nothing.  ``used`` has the places of the
    commonest terms.
    """
    off, off_words = ([discounts(x) for x in rows] for rows in (have, have_words))
    share = COMMON // max(pairs.count(), 1)
    schema = pa.schema([("shard", pa.int32()), *((x, pa.binary()) for x in ("keys", "used", "costs_0", "costs_1", "costs_2"))])

    def word_costs(total: np.ndarray) -> np.ndarray:
        freed = np.stack([off[k][1:] @ total[5 * k + 2 : 5 * k + 5] for k in range(3)])
        return -np.log(np.where(freed > 0, freed / np.maximum(total[1::5], 1), 1))

    def pair_costs(fold: int, counts: np.ndarray, first: np.ndarray, second: np.ndarray, about: np.ndarray) -> np.ndarray:
        low, less, (after, _, *kinds) = have_words[fold], off_words[fold], about[5 * fold : 5 * fold + 5]
        free = less[1:] @ [low[0], low[1], low[4] - low[0] - low[1]]
        alone = (after - less[np.minimum(after, 3)] + free / max(low[4], 1)) / max(low[5], 1)
        costs, seen = np.zeros(len(counts)), counts > 0
        gain = (counts - off[fold][np.minimum(counts, 3)])[seen] / ((off[fold][1:] @ np.stack(kinds))[first[seen]] * alone[second[seen]])
        costs[seen] = -np.log1p(gain)
        return costs

    def weigh(held: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("source")
        answers = told.column("parts").to_pylist()
        keys, costs, used = [np.zeros(0, np.uint64)], [np.zeros((3, 0))], [np.zeros(0, np.int64)]
        if told.num_rows and told.column("source")[0].as_py() < 0:
            own, total = answers.pop(0)
            total = unpacked(total).reshape(15, -1).astype(np.int64)
            keys.append(_keys(own))
            costs.append(word_costs(total))
            used.append(total[11])
        for parts in held.column("parts").to_pylist():  # one, or none without pairs
            names, first, second, counts = _pairs_of(parts)
            about = np.concatenate([unpacked(x[0]).reshape(15, -1) for x in answers], axis=1).astype(np.int64)
            counts = _halves_and_all(counts)
            keys.append(pair_keys(names[first], names[second]))
            costs.append(np.stack([pair_costs(k, counts[k], first, second, about) for k in range(3)]))
            used.append(counts[2])
        keys, costs, used = np.concatenate(keys), np.concatenate(costs, axis=1), np.concatenate(used)
        order = np.argsort(keys)
        often = np.sort(np.argsort(-used[order], kind="stable")[:share])
        costs = costs[:, order].astype(np.float16).view(np.uint16)
        shard = (told if told.num_rows else held).column("shard")[0].as_py()
        return pa.Table.from_batches([_rows([(shard, _steps(keys[order]), _steps(often.astype(np.uint64)), *map(packed, costs))], schema)])

    found = pairs.groupBy("shard").cogroup(words.groupBy("shard"))
    return stored_lean(found.applyInArrow(weigh, "shard int, keys binary, used binary, costs_0 binary, costs_1 binary, costs_2 binary"), "term-costs")


def common_terms(terms: DataFrame, folds: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The commonest terms' keys and costs for each of ``folds``; a last key that no term has ends them."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, used, *costs in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                place = _keys(used).astype(np.int64)
                yield pa.record_batch([pa.array([x], pa.binary()) for x in (_steps(_keys(keys)[place]), *(packed(unpacked(x)[place]) for x in costs))], ["keys", *names])

    names = [f"costs_{k}" for k in folds]
    rows = terms.select("keys", "used", *names).mapInArrow(pick, ", ".join(f"{x} binary" for x in ["keys", *names])).collect()  # COMMON terms in all
    keys = np.concatenate([np.zeros(0, np.uint64), *(_keys(x[0]) for x in rows)])
    order = np.argsort(keys)
    keys = np.append(keys[order], np.uint64(1 << 63))
    return {fold: (keys, np.append(np.concatenate([np.zeros(0), *(_costs(x[k]) for x in rows)])[order], 0).astype(np.float32)) for k, fold in enumerate(folds, 1)}


def _costs(data: bytes) -> np.ndarray:
    return unpacked(data).astype(np.uint16).view(np.float16).astype(np.float64)


def perplexities(docs: DataFrame, costs: dict[int, np.ndarray], terms: DataFrame, shards: int) -> DataFrame:
    """(key, n_symbols, perplexity) for each text of ``docs`` (key, text, fold); texts without symbols have no perplexity.

    ``fold`` names the counts by which a text is judged, ``costs`` has their tables of symbols.
    """
    folds = list(costs)
    common = common_terms(terms, folds)
    sent = docs.sparkSession.sparkContext.broadcast((costs, common))  # of fixed size
    text_bits, last_text = np.uint64(64 - KEY_BITS), np.uint64(BLOCK_TEXTS - 1)
    asked_schema = pa.schema([("block", pa.int64()), ("fold", pa.int32()), ("shard", pa.int32()), ("parts", _PARTS), ("about", _PARTS)])
    asked_sql = "block long, fold int, shard int, parts array<binary>, about array<binary>"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple[np.ndarray, ...]]] = {fold: [] for fold in folds}
        for whole in in_slices(batches, "text", PART_BYTES):
            for part in (whole.slice(k, BLOCK_TEXTS) for k in range(0, whole.num_rows, BLOCK_TEXTS)):
                chosen = part.column("fold").to_numpy()
                for fold, mine in held.items():
                    some = part.filter(pa.array(chosen == fold))
                    if mine and (sum(len(x[3]) for x in mine) >= BLOCK_WORDS or sum(len(x[0]) for x in mine) + some.num_rows > BLOCK_TEXTS):
                        yield send(mine, fold, block)
                        mine.clear()
                        block += 1
                    mine.append(terms_of(some.column("text"), some.column("key").to_numpy(), fold))
        for fold, mine in held.items():
            if mine:
                yield send(mine, fold, block)
                block += 1

    def terms_of(texts: pa.Array, names: np.ndarray, fold: int) -> tuple[np.ndarray, ...]:
        found = read(texts)
        edges = found.place[found.bounds]
        spelt = np.diff(np.append(0, np.cumsum(sent.value[0][fold][runs(found.codes, edges)], dtype=np.float64))[edges])
        before, words, text = word_pairs(found)
        terms = np.sort(np.concatenate([pair_keys(before, words), before]) << text_bits | np.tile(text.astype(np.uint64), 2))
        keys = terms >> text_bits
        known, values = sent.value[1][fold]
        place = np.searchsorted(known, keys)
        hit = known[place] == keys
        spelt += np.bincount((terms[hit] & last_text).astype(np.int64), values[place[hit]], len(names))
        return names, np.diff(edges), spelt, terms[~hit]

    def send(held: list[tuple[np.ndarray, ...]], fold: int, block: int) -> pa.RecordBatch:
        names, lengths, spelt = (np.concatenate([x[k] for x in held]) for k in range(3))
        firsts = np.cumsum([0] + [len(x[0]) for x in held]).astype(np.uint64)
        terms = np.concatenate([x[3] + first for x, first in zip(held, firsts, strict=False)])  # the last bits tell the text
        terms.sort()
        keys, text = terms >> text_bits, terms & last_text
        about = [packed(names.view(np.uint64)), packed(lengths), packed(spelt.view(np.uint64))]
        rows = []
        for shard, x in enumerate(_by_shard(keys, shards)):
            own, times = np.unique(keys[x], return_counts=True)
            rows.append((block, fold, shard, [packed(np.array([len(names)])), _steps(own), packed(times), packed(text[x])], about if shard == block % shards else []))
        return _rows(rows, asked_schema)

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = held.to_pylist()  # one, or none without trusted text
        keys = np.append(_keys(rows[0]["keys"]) if rows else np.zeros(0, np.uint64), np.uint64(1 << 63))
        values = {k: np.append(_costs(rows[0][f"costs_{k}"]) if rows else np.zeros(0), 0) for k in folds}
        sums = []
        for fold, (size, own, times, text) in zip(asked.column("fold").to_pylist(), asked.column("parts").to_pylist(), strict=True):
            own = _keys(own)
            place = np.searchsorted(keys, own)
            cost = np.where(keys[place] == own, values[fold][place], 0)
            found = np.bincount(unpacked(text).astype(np.int64), np.repeat(cost, unpacked(times).astype(np.int64)), int(unpacked(size)[0]))
            sums.append([packed(found.astype(np.float32).view(np.uint32))])
        return asked.set_column(asked.column_names.index("parts"), "parts", pa.array(sums, _PARTS))

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        names, lengths, spelt = (unpacked(x) for x in next(x for x in table.column("about").to_pylist() if x))
        total = spelt.view(np.float64) + sum(unpacked(x[0]).astype(np.uint32).view(np.float32).astype(np.float64) for x in table.column("parts").to_pylist())
        mean = np.where(lengths > 0, total / np.maximum(lengths, 1), np.nan)
        return pa.table({"key": names.view(np.int64), "n_symbols": lengths.astype(np.int64), "perplexity": pa.array(np.exp(mean), from_pandas=True)})

    held = terms.select("shard", "keys", *(f"costs_{k}" for k in folds))
    passes, found = min(PASSES, shards // PASS_SHARDS), []
    for k in range(passes):
        asked = docs.where(F.pmod("key", F.lit(passes)) == k).select("key", "text", F.col("fold").cast("int").alias("fold")).mapInArrow(ask, asked_sql)
        sums = asked.groupBy("shard").cogroup(held.groupBy("shard")).applyInArrow(answer, asked_sql)
        judged = sums.groupBy("block").applyInArrow(add, "key long, n_symbols long, perplexity double")
        judged = judged.groupBy("key").agg(F.max("n_symbols").alias("n_symbols"), F.max("perplexity").alias("perplexity"))  # equal texts
        found.append(stored_lean(judged, "perplexities"))
    sent.destroy()  # every executor has a copy on disk
    return reduce(DataFrame.union, found)


class QualityModel(NamedTuple):
    """What is known of trusted text.

    ``costs`` is the table of symbols.  ``terms`` has the costs of words and
    pairs in ``shards``.  ``pairs`` tells how many pairs of words occur once,
    twice, three and four times and at all, and the number of words.  ``limits``
    has the highest usual perplexity by language and length, ``overall`` that of
    any trusted text.
    """

    costs: np.ndarray
    terms: DataFrame
    shards: int
    pairs: np.ndarray
    limits: DataFrame
    overall: float


def _slot() -> Column:
    """A text's language and the power of two below its length."""
    return F.struct("lang", F.floor(F.log2(F.greatest("n_symbols", F.lit(1)))).alias("size")).alias("slot")


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> QualityModel:
    """Learn the model and the thresholds from all trusted documents.

    ``trusted_ids`` has one column of ids.  Thresholds lie just above
    ``QUANTILE`` of the trusted documents' perplexity, by language and length.  For that, each half
    of the documents is judged by the counts of the other; equal texts are in
    the same half.  Where a language has fewer than ``ENOUGH`` trusted documents
    of a length, those of all languages count, and where these are too few, the
    highest perplexity of any.  With no trusted documents there is no threshold.
    """
    chosen = trusted_ids.toDF("id").where("id is not null").distinct()
    chosen = F.broadcast(chosen) if chosen.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else chosen
    trusted = docs.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).join(chosen, "id", "left_semi")
    trusted = trusted.select("lang", "text", F.xxhash64("text").alias("key")).withColumn("fold", F.pmod("key", F.lit(2)))
    counts = count_runs(trusted.select("text", "fold"))
    halves = [counts.get(k, np.zeros(SIZE**ORDER, np.int64)) for k in range(2)]
    both = halves[0] + halves[1]
    shards = FEW_SHARDS + int(both.sum()) // SHARD_SYMBOLS
    pairs = count_pairs(trusted.select("text", "fold"), shards)
    words, have = count_words(pairs, shards), _low_sums(pairs)
    terms = term_costs(pairs, words, have, _low_sums(words))

    other = trusted.select("key", "text", (1 - F.col("fold")).alias("fold"))
    found = perplexities(other, {k: log_costs(halves[k]) for k in range(2)}, terms, shards).where("perplexity is not null")
    found = stored(trusted.select("lang", "key").join(found, "key").select(_slot(), "perplexity"), "trusted-perplexities")

    limit = [F.percentile_approx("perplexity", QUANTILE, 10_000).alias("limit"), F.count("*").alias("n")]
    own = found.groupBy("slot").agg(*limit)
    shared = found.groupBy(F.col("slot.size").alias("size")).agg(*limit).where(F.col("n") >= ENOUGH).select("size", F.col("limit").alias("shared"))
    limits = own.join(shared, F.col("slot.size") == F.col("size"), "left").select("slot", F.when(F.col("n") >= ENOUGH, F.col("limit")).otherwise(F.col("shared")).alias("limit"))
    limits = limits.select("slot", (F.col("limit") * MARGIN).alias("threshold"))
    highest = found.agg(F.max("perplexity")).first()[0]
    return QualityModel(log_costs(both), terms, shards, have[2], stored(limits, "quality-thresholds"), np.inf if highest is None else highest * MARGIN)


def _judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(row, lang, n_symbols, perplexity, threshold, keep) for ``docs`` (row, lang, text)."""
    docs = docs.withColumn("key", F.xxhash64("text"))
    found = perplexities(docs.select("key", "text", F.lit(2).alias("fold")), {2: model.costs}, model.terms, model.shards)
    found = docs.select("row", "lang", "key").join(found, "key").drop("key").withColumn("slot", _slot())
    found = with_lookup(found, model.limits, "slot").withColumn("threshold", F.coalesce("threshold", F.lit(float(model.overall))))
    return found.withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))).drop("slot")


def judge_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(id, lang, n_symbols, perplexity, threshold, keep) for every row of ``docs``.

    Null and empty texts have no perplexity and aren't kept.  Long texts are read
    whole; repeated rows are judged alike; other columns are ignored.  An empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("row"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    return _judged(rows, model).withColumnRenamed("row", "id")


def without_poor(docs: DataFrame, model: QualityModel, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the model keeps, unchanged, whatever their columns are called.

    Text and language alone decide, so the rows themselves stay where they are unless very many texts are poor.
    """
    verdict = F.struct(F.xxhash64(text_column).alias("key"), F.col(lang_column).cast("string").alias("lang"))
    rows = docs.select(verdict.alias("row"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    poor = stored(_judged(rows, model).where("not keep").select(F.col("row").alias("verdict")).distinct(), "poor-texts")
    poor = F.broadcast(poor) if poor.count() <= BROADCAST_ROWS else poor
    return docs.select(F.struct("*").alias("row"), verdict.alias("verdict")).join(poor, "verdict", "left_anti").select("row.*")
