"""Packing documents into training sequences without changing their order.

The texts of a slice of the table form one stream of token ids.  Dynamic
programming chooses where to cut it into windows: at the ends of documents or
sentences where possible, so that padding plus penalties for cut documents is
least.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.text import encoder, in_slices, ragged

#: What a cut costs, in padding tokens: after a sentence, and elsewhere inside a document.
SENTENCE_CUT, OTHER_CUT = 4, 64
#: Ids between cuts that are considered inside a document.
STEP = 32


def cut_places(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, ascending, and what each costs.

    ``ends``: where documents end; ``closing``: for each token id, whether it ends a sentence.
    """
    after = np.flatnonzero(closing[ids]) + 1
    after = after[np.concatenate([[True], after[1:] // STEP != after[:-1] // STEP])] if len(after) else after
    sure = np.union1d(np.union1d(after, ends), [0, len(ids)])
    gaps = (np.diff(sure) - 1) // (4 * STEP)
    inner = np.repeat(sure[:-1], gaps) + 4 * STEP * (ragged(np.zeros_like(gaps), gaps) + 1)
    places = np.union1d(sure, inner)
    costs = np.full(len(places), OTHER_CUT)
    costs[np.searchsorted(places, after)] = SENTENCE_CUT
    costs[np.searchsorted(places, np.append(ends, [0, len(ids)]))] = 0
    return places, costs


def best_cuts(places: np.ndarray, costs: np.ndarray, limit: int) -> np.ndarray:
    """The places, first and last included, that split the stream into windows of at most ``limit`` at the least cost.

    The cheapest start of a window that ends here is the head of a queue,
    whose starts lie within reach and grow ever dearer.
    """
    places, costs = places.tolist(), costs.tolist()
    came_from = [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # cost so far plus place; place; index
    for k in range(1, len(places)):
        here = places[k]
        while queue[0][1] < here - limit:
            queue.popleft()
        value, _, came_from[k] = queue[0]
        value += limit + costs[k]  # minus the place for padding, plus the place for the queue
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, k))
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(came_from[chosen[-1]])
    return np.array([places[k] for k in reversed(chosen)])


def pack_sequences(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 1, limit: int = 2048) -> DataFrame:
    """One row per piece: (id, start, length, ids, doc_tokens, sequence_id, offset).

    A document's ids and then ``end_id`` are laid out in the table's order and
    cut into sequences of at most ``limit``.  ``ids`` holds the piece as
    little-endian unsigned 32-bit integers; ``start`` is its place in the
    document and ``offset`` its place in the sequence.  Null texts count as
    empty and give the end id alone; repeated rows are packed as often as they
    occur.  Nothing is shuffled: each task packs what it reads.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, True)
        vocabulary = encode.tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[i for token, i in vocabulary.items() if token.endswith((".", "!", "?", "Ċ"))]] = True  # Ċ stands for a line feed
        sequence = TaskContext.get().partitionId() << 32
        for part in in_slices(batches, "text"):
            ids, bounds = encode.encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            cuts = best_cuts(*cut_places(ids, bounds[1:], closing), limit)
            starts = np.union1d(cuts, bounds)
            starts, lengths = starts[:-1], np.diff(starts)
            doc = np.searchsorted(bounds, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right") - 1
            bytes_at = pa.py_buffer((4 * np.append(starts, len(ids))).astype(np.int32))
            pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, bytes_at, pa.py_buffer(ids.astype("<u4"))])
            columns = [starts - bounds[doc], lengths, pieces, np.diff(bounds)[doc], sequence + window, starts - cuts[window]]
            yield pa.record_batch([part.column("id").take(pa.array(doc)), *map(pa.array, columns)], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1

    kind = dict(docs.dtypes)[id_column]
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(apply, schema)
