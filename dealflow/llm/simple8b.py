"""Simple-8b coding of unsigned integers in 64-bit words, with numpy.

The top four bits of a word are a selector; it tells how many values of how
many bits fill the other 60.  Selector 0 is an escape: the next word holds one
value whole.  Values are coded in blocks of 1,024 and the first word of each
block is noted, so that any block can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word for selectors 1 to 14; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WORD = np.uint64


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words, and where the words of each block start."""
    values = values.astype(_WORD)
    n, blocks = len(values), -(-len(values) // BLOCK)
    widths = 60 // COUNTS
    padded = np.concatenate([np.pad(values, (0, blocks * BLOCK - n)).reshape(blocks, BLOCK), np.zeros((blocks, 60), _WORD)], axis=1).ravel()
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)  # one too many for some values of over 53 bits
    best, total = np.zeros(len(padded), np.uint8), len(padded)  # for each place, the selector that takes most values from there on
    for k in reversed(range(len(COUNTS))):
        count = int(COUNTS[k])
        wide = np.concatenate([np.zeros(1, np.int32), np.cumsum(bits > widths[k], dtype=np.int32)])  # too wide values before each place
        np.copyto(best[: total + 1 - count], k + 1, where=wide[count:] == wide[: total + 1 - count])
    row = BLOCK + 60
    at = np.arange(blocks) * row
    ends = at + BLOCK
    ends[-1:] -= blocks * BLOCK - n
    taken = np.concatenate([[1], COUNTS])
    places, selectors, owners, live = [], [], [], np.arange(blocks)
    while len(live):
        here = at[live]
        chosen = best[here]
        places.append(here)
        selectors.append(chosen)
        owners.append(live)
        at[live] = here = here + taken[chosen]
        live = live[here < ends[live]]
    if not places:
        return np.zeros(0, _WORD), np.zeros(0, np.int64)
    places, selectors, owners = map(np.concatenate, (places, selectors, owners))
    order = np.argsort(places)
    places, selectors, owners = places[order], selectors[order], owners[order]
    target = np.arange(len(places)) + np.cumsum(selectors == 0) - (selectors == 0)
    words = np.zeros(len(places) + int((selectors == 0).sum()), _WORD)
    for k, (count, width) in enumerate(zip(COUNTS, widths, strict=True), 1):
        mine = np.flatnonzero(selectors == k)
        word = np.full(len(mine), k << 60, _WORD)
        for slot in range(count):
            word |= padded[places[mine] + slot] << _WORD(slot * width)
        words[target[mine]] = word
    escaped = selectors == 0
    words[target[escaped] + 1] = padded[places[escaped]]
    return words, target[np.searchsorted(owners, np.arange(blocks))]


def decode(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of the blocks whose words start at ``starts``."""
    if not n:
        return np.zeros(0, _WORD)
    raw = np.zeros(len(words), bool)  # words that hold an escaped value; one after the other, as such a value may look like an escape
    suspects = np.flatnonzero(words >> _WORD(60) == 0)
    for k in suspects.tolist():
        if not raw[k]:
            raw[k + 1] = True
    heads = np.flatnonzero(~raw)
    selectors = (words[heads] >> _WORD(60)).astype(np.int64)
    counts = np.where(selectors > 0, COUNTS[selectors - 1], 1)
    # A block's last word may have room for more values than are left: those places are written again by the next block.
    block = np.searchsorted(starts, heads, "right") - 1
    ends = np.cumsum(counts)
    first = ends - counts
    first += block * BLOCK - first[np.searchsorted(heads, starts)][block]
    values = np.zeros(n + 60, _WORD)
    for k, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(selectors == k)
        width, mask = 60 // count, _WORD((1 << int(60 // count)) - 1)
        limit = np.minimum((block[mine] + 1) * BLOCK, n)
        for slot in range(count):
            inside = first[mine] + slot < limit
            values[first[mine][inside] + slot] = (words[heads[mine][inside]] >> _WORD(slot * width)) & mask
    escaped = selectors == 0
    values[first[escaped]] = words[heads[escaped] + 1]
    return values[:n]
