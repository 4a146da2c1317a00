"""Word probabilities summed over all ways to cut a word into subword pieces.

The pieces come from an existing vocabulary.  A word starts with the mark ▁,
and only its first piece carries it, so a sequence of pieces spells exactly
one sequence of words.  Single bytes are pieces too; no word has probability 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MARK = "▁"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Longer pieces are left out; a longer stretch is spelt with several.
MAX_PIECE = 16


class Pieces:
    """Pieces as hashes of their bytes, with a natural log weight each; single bytes come first."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ranked = [(-model.get_score(i), model.id_to_piece(i)) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        spelt = {bytes([b]): 1e4 + b for b in range(256)}
        for rank, piece in ranked:
            text = piece.lower().replace(_MARK, " ").encode()
            if len(text) <= MAX_PIECE and b" " not in text[1:]:
                spelt[text] = min(rank, spelt.get(text, rank))
        hashes = np.array([_hash_of(text) for text in spelt], np.uint64)
        order = np.argsort(hashes)
        self.hashes, weights = hashes[order], 1 / (np.abs(np.array(list(spelt.values())))[order] + 10)
        # The vocabulary's scores are ranks: the k-th piece starts with a weight in proportion to 1 / k.
        self.log_weights = np.log(weights / weights.sum())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes


def _hash_of(text: bytes) -> int:
    value = 0
    for byte in text:
        value = (value * int(_MULTIPLIER) + byte + 1) % (1 << 64)
    return value


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, bytes as a matrix) of the words of each length, with a space before each, at most 100,000 at once."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(same):
            rows = max(1, min(100_000, 2_000_000 // (int(lengths[same[0]]) + 1)))
            for some in np.split(same, range(rows, len(same), rows)):
                letters = data[offsets[some][:, None] + np.arange(lengths[some[0]])]
                yield some, np.concatenate([np.full((len(some), 1), 32, np.uint8), letters], axis=1)


def _arcs(pieces: Pieces, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, end, rows, pieces, log weights) for each stretch that is a piece in some row, by end."""
    n, length = letters.shape
    plain = letters.astype(np.uint64) + np.uint64(1)
    ending: list[np.ndarray] = []  # hashes of the stretches that end here, longest first
    for end in range(1, length + 1):
        ending = [h * _MULTIPLIER + plain[:, end - 1] for h in ending[-(MAX_PIECE - 1) :]] + [plain[:, end - 1].copy()]
        for back, hashes in enumerate(reversed(ending), 1):
            place, known = pieces.find(hashes)
            rows = np.flatnonzero(known)
            if len(rows):
                yield end - back, end, rows, place[rows], pieces.log_weights[place[rows]]


def log_probabilities(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """Natural log of each word's total weight over all ways to cut it."""
    result = np.zeros(len(words))
    for index, letters in _by_length(words):
        forward = np.full((letters.shape[1] + 1, len(index)), -np.inf)
        forward[0] = 0
        for start, end, rows, _, weight in _arcs(pieces, letters):
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + weight)
        result[index] = forward[-1]
    return result


def expected_counts(pieces: Pieces, words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used when every word occurs ``counts`` times and its cuts share it by their weight."""
    used = np.zeros(len(pieces.hashes))
    for index, letters in _by_length(words):
        arcs = list(_arcs(pieces, letters))
        forward = np.full((letters.shape[1] + 1, len(index)), -np.inf)
        backward = forward.copy()
        forward[0], backward[-1] = 0, 0
        for start, end, rows, _, weight in arcs:
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + weight)
        for start, end, rows, _, weight in sorted(arcs, key=lambda x: -x[1]):
            backward[start, rows] = np.logaddexp(backward[start, rows], backward[end, rows] + weight)
        for start, end, rows, place, weight in arcs:
            share = np.exp(forward[start, rows] + weight + backward[end, rows] - forward[-1, rows])
            used += np.bincount(place, share * counts[index[rows]], len(used))
    return used
