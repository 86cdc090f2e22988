"""Simple-8b coding of token ids in 64-bit words, for whole NumPy arrays.

The top 4 bits of a word select how many values share the other 60 and how
wide each is.  A value too wide to share takes the escape selector and has a
word of its own.  Values are coded in blocks of ``BLOCK``, each of which starts
a new word, so a reader can begin at any block given the blocks' word offsets.
"""

from __future__ import annotations

import numpy as np

from ..shipping import ship_by_value

ship_by_value(__name__)

BLOCK = 1024
# Values in a word and bits of each, by selector.  The last one is the escape.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
             (2, 30), (1, 60))
_COUNTS = np.array([n for n, _ in SELECTORS], dtype=np.int64)
_BITS = np.array([bits for _, bits in SELECTORS], dtype=np.int32)


def _choices(values: np.ndarray) -> np.ndarray:
    """For each place, the selector of a word that begins there: the first whose values all fit.

    A block is a row, and what lies beyond its end fits anyhow: a word may stay part empty there.
    """
    blocks, most = -(-len(values) // BLOCK), SELECTORS[0][0]
    largest = np.zeros((blocks, BLOCK + most), values.dtype)  # of the values that a word would hold
    for block in range(blocks):
        own = values[block * BLOCK:(block + 1) * BLOCK]
        largest[block, :len(own)] = own
    chosen, held = np.full((blocks, BLOCK), len(SELECTORS) - 1, dtype=np.int8), 1
    for count, bits in SELECTORS[-2::-1]:
        more = count - held  # at most as many again
        largest, held = np.maximum(largest[:, :largest.shape[1] - more], largest[:, more:]), count
        fits = largest[:, :BLOCK] < min(1 << bits, np.iinfo(values.dtype).max)
        chosen -= fits.view(np.int8)  # what fits here fits all wider values too
        if not fits[:, :BLOCK - count].any():
            break  # fewer bits fit nowhere either, but for the ends of blocks
    return chosen.ravel()[:len(values)]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of ``values`` (below 2^60) and the word offset of each block."""
    n = len(values)
    if not n:
        return np.zeros(0, "<u8"), np.zeros(0, np.int64)
    places = np.arange(n, dtype=np.int32)
    left = np.minimum(BLOCK - places % BLOCK, n - places)
    chosen = _choices(values)
    values = values.astype(np.uint64)
    step = np.minimum(_COUNTS[chosen], left)
    # All blocks advance together, one word each time.
    is_start = np.zeros(n, dtype=bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        is_start[at] = True
        at = at + step[at]
        open_ = at < ends
        at, ends = at[open_], ends[open_]
    starts = np.flatnonzero(is_start)
    selectors, sizes = chosen[starts], np.diff(starts, append=n)
    place = places - np.repeat(starts.astype(np.int32), sizes)  # in its word
    shift = (place * np.repeat(_BITS[selectors], sizes)).astype(np.uint64)
    words = selectors.astype(np.uint64) << np.uint64(60) | np.bitwise_or.reduceat(values << shift, starts)
    return words.astype("<u8"), np.searchsorted(starts, np.arange(0, n, BLOCK))


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of whole consecutive blocks, the last of which may be short."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    out = np.zeros(n, dtype=np.uint64)
    # Only the last word of a block can be part empty: find the blocks' ends by adding up counts.
    begins = np.zeros(len(words), dtype=np.int64)
    done, at = 0, 0
    totals = np.concatenate([[0], np.cumsum(counts)])
    while done < n:
        size = min(BLOCK, n - done)
        end = int(np.searchsorted(totals, totals[at] + size))
        begins[at:end] = done + totals[at:end] - totals[at]
        done, at = done + size, end
    limit = np.minimum(begins // BLOCK * BLOCK + BLOCK, n)
    for selector, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            place = begins[own] + k
            has = place < limit[own]
            out[place[has]] = (words[own[has]] >> np.uint64(bits * k)) & mask
    return out
