"""Splitting batches of text into words and units with Arrow and numpy.

A batch of texts is cut into short units (words), each distinct unit is
handled once, and the results are spread back over the occurrences.  Null
texts count as empty.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text that are split at once where results don't depend on it: numbers for all bytes and words take many times as much.
PART_BYTES = 1 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: First bytes of characters that are never white space: visible ASCII and the letters U+00C0 to U+03FF.
_IS_VISIBLE = np.zeros(256, bool)
_IS_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xD0)]] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b".,;:!?")] = True


class Units(NamedTuple):
    """Occurrences of units in a batch: ``codes`` index ``distinct``; text i owns codes[bounds[i]:bounds[i + 1]]."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def release_memory() -> None:
    """Give memory that is free in this process back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def row_spans(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive parts with about ``max_bytes`` each (one longer text stays whole)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield first, last - first
        first = last


def in_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of ``column`` (one longer text stays whole).

    Spare memory goes back to the system before and after, as workers wait for later tasks with what they hold.
    """
    release_memory()
    for batch in batches:
        for first, size in row_spans(batch.column(column), max_bytes):
            yield batch.slice(first, size)
    release_memory()


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all texts in one piece, and where each text starts (and the last one ends)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes() if data else b""
    return whole, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never crosses from one text into the next."""
    space = _IS_SPACE[data]
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    starts[edges] = ~space[edges]
    ends[edges[1:] - 1] = ~space[edges[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _as_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _coded(units: pa.Array, bounds: np.ndarray) -> Units:
    coded = units.dictionary_encode()
    return Units(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, bounds)


def words(texts: pa.Array) -> Units:
    """The words of each text (runs without white space), with A-Z lower-cased."""
    whole, bounds = raw_bytes(texts)
    data = np.frombuffer(whole.translate(_LOWER), np.uint8)
    starts, ends = word_spans(data, bounds)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return _coded(_as_binary(data[~_IS_SPACE[data]], offsets), np.searchsorted(starts, bounds))


def _stops_after_letters(data: np.ndarray) -> np.ndarray:
    """Where a punctuation mark follows a letter a-z: tokenizers start a new piece there."""
    cut = np.zeros(len(data), bool)
    cut[1:] = _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
    return cut


def spaced_units(texts: pa.Array) -> Units:
    """Units for a tokenizer that keeps white space: the units of a text joined together are the text.

    A text is cut before a space or line feed that a visible character
    follows, and before punctuation after a letter.  A tokenizer that starts
    new pieces there gives the same ids for the units as for the whole text.
    """
    whole, bounds = raw_bytes(texts)
    data = np.frombuffer(whole, np.uint8)
    cut = np.zeros(len(data), bool)
    cut[:-1] = ((data[:-1] == 32) | (data[:-1] == 10)) & _IS_VISIBLE[data[1:]]
    filled = np.diff(bounds) > 0
    cut[bounds[1:][filled] - 1] = False
    cut |= _stops_after_letters(data)
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return _coded(_as_binary(whole, np.append(starts, len(data))), np.searchsorted(starts, bounds))


def plain_units(texts: pa.Array) -> Units:
    """Units for a tokenizer that drops white space and capitals: words, with punctuation after a letter apart.

    A capital before a character outside ASCII stays, as an accent may follow.
    """
    whole, bounds = raw_bytes(texts)
    data = np.frombuffer(whole, np.uint8)
    capital = (data >= 65) & (data <= 90)
    capital[:-1] &= data[1:] < 128
    data = data + 32 * capital.astype(np.uint8)
    kept = ~_IS_SPACE[data]
    cut = _stops_after_letters(data)
    cut[word_spans(data, bounds)[0]] = True
    starts = np.flatnonzero(cut)
    place = np.concatenate([[0], np.cumsum(kept)])
    return _coded(_as_binary(data[kept], np.append(place[starts], place[-1])), np.searchsorted(starts, bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each start and length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class UnitEncoder:
    """Token ids of whole texts, with the ids of each distinct unit kept for reuse.

    ``spaced`` tells a tokenizer that keeps white space (units carry the one
    before them) from one that drops it (units are plain words).
    """

    #: Units that are kept, and new ones that are encoded at once; both bound a worker's memory.
    MAX_UNITS, NEW_UNITS = 400_000, 10_000

    def __init__(self, path: str, spaced: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core; more threads only take memory
        from tokenizers import Tokenizer

        self.tokenizer, self.units = Tokenizer.from_file(path), spaced_units if spaced else plain_units
        vocabulary, self.spaced = self.tokenizer.get_vocab(), spaced
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens with a space before them (Ġ), or else those that end a word
        self.is_edge[[i for token, i in vocabulary.items() if (token.startswith("Ġ") if spaced else token.endswith("</w>"))]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.size = 0

    def _ids_of(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())), lengths

    def _learn(self, new: list[bytes]) -> None:
        texts = [x.decode() for x in new]
        # Words of letters alone are nearly always one piece each, so many can be encoded as one text and told apart by their edges.
        # Where a tokenizer splits one of them, the edges are more than the words, and these are encoded one by one.
        words = [k for k, x in enumerate(texts) if (x[1:].isalpha() and x[0] == " " if self.spaced else x.isalpha())]
        groups = [words[first : first + 500] for first in range(0, len(words), 500)]
        ids, sizes = self._ids_of(["".join(texts[k] if self.spaced else f"{texts[k]} " for k in group) for group in groups])
        found = np.diff(np.append(0, np.cumsum(self.is_edge[ids]))[np.append(0, np.cumsum(sizes))])
        whole = found == np.fromiter(map(len, groups), np.int64, len(groups))
        ids, words = ids[np.repeat(whole, sizes)], [k for group, fits in zip(groups, whole, strict=True) if fits for k in group]
        others = sorted(set(range(len(texts))).difference(words))
        edges = np.flatnonzero(self.is_edge[ids])
        sizes = np.diff(np.append(edges, len(ids))) if self.spaced else np.diff(edges, prepend=-1)
        more, more_sizes = self._ids_of([texts[k] for k in others])
        lengths, total = np.concatenate([sizes, more_sizes]), len(ids) + len(more)
        first = len(self.known)
        while len(self.ids) < self.size + total:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < first + len(new) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.size : self.size + total] = np.concatenate([ids, more])
        self.ends[first + 1 : first + 1 + len(new)] = self.size + np.cumsum(lengths)
        self.size += total
        self.known.update(zip((new[k] for k in [*words, *others]), range(first, first + len(new)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (and the last one's end)."""
        parts = [self._encode_part(texts.slice(*span)) for span in row_spans(texts, PART_BYTES)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(x[0] for x in parts)])
        return ids, np.cumsum(np.concatenate([np.zeros(1, np.int64), *(np.diff(x[1]) for x in parts)]))

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, distinct, bounds = self.units(texts)
        if len(self.known) > self.MAX_UNITS:
            self._forget()
        distinct = distinct.to_pylist()
        new = [x for x in distinct if x not in self.known]
        for first in range(0, len(new), self.NEW_UNITS):
            self._learn(new[first : first + self.NEW_UNITS])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        starts = self.ends[place]
        lengths = self.ends[place + 1] - starts
        each = lengths[codes]
        return self.ids[ragged(starts[codes], each)], np.concatenate([[0], np.cumsum(each)])[bounds]


@lru_cache(maxsize=2)
def encoder(path: str, spaced: bool) -> UnitEncoder:
    """One encoder per Python worker and vocabulary file, kept from task to task."""
    return UnitEncoder(path, spaced)
