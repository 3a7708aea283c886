"""Word-aligned coding of small whole numbers (Simple-8b).

Every 64-bit word holds a selector in its top four bits and as many values as
fit into the other sixty. The last selector is the escape for a value that
needs more room than two in a word give. Frames of ``FRAME`` values begin with
a word of their own, so a reader can start at any frame.
"""

from __future__ import annotations

import numpy as np

#: Values in a word and bits of each, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
FRAME = 8192
#: Values from which on the selectors after the first are too narrow.
LIMITS = np.array([1 << int(b) for b in BITS[1:-1]], dtype=np.uint64)


def encode_frame(values: np.ndarray) -> np.ndarray:
    """Words for some values under 2**60."""
    n = len(values)
    padded = np.zeros(n + int(COUNTS[0]), dtype=np.uint64)
    padded[:n] = values
    # The last selector, so the fewest in a word, that leaves room for a value.
    fits = (np.searchsorted(LIMITS, values, side="right") + 1).astype(np.int8)
    place = np.arange(n)
    selector = np.full(n, len(COUNTS) - 1)
    least = int(fits.min())
    for s in range(len(COUNTS) - 2, least - 1 if least > 1 else -1, -1):
        too_large = np.append(np.flatnonzero(fits > max(s, 1)), len(padded))
        runs = np.diff(too_large, prepend=-1)
        # Where no run is long enough, there is nothing to choose.
        if max(runs[:-1].max(initial=0), n - too_large[-1] + runs[-1]) > COUNTS[s]:
            selector[np.repeat(too_large, runs)[:n] - place >= COUNTS[s]] = s
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, dtype=np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = chosen == s
        if BITS[s]:
            shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
            words[own] |= np.bitwise_or.reduce(padded[first[own][:, None] + np.arange(COUNTS[s])] << shifts, axis=1)
    return words


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all values, and the index of each frame's first word."""
    frames = [encode_frame(values[i : i + FRAME]) for i in range(0, len(values), FRAME)]
    offsets = np.cumsum([0, *map(len, frames)])[:-1] if frames else np.empty(0, dtype=np.int64)
    return np.concatenate(frames) if frames else np.empty(0, dtype=np.uint64), offsets


def decode_frame(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of one frame."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    first = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    out = np.zeros(n + int(COUNTS[0]), dtype=np.uint64)
    for s in np.unique(chosen):
        if BITS[s]:
            own, shifts = chosen == s, (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
            mask = np.uint64((1 << int(BITS[s])) - 1)
            out[first[own][:, None] + np.arange(COUNTS[s])] = (words[own][:, None] >> shifts) & mask
    return out[:n]


def decode(words: np.ndarray, offsets: np.ndarray, n: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Values first to last (exclusive) of ``n`` coded ones. Only the frames
    that hold them are decoded."""
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, dtype=np.uint64)
    ends = np.append(offsets[1:], len(words))
    frames = range(first // FRAME, (last - 1) // FRAME + 1)
    parts = [decode_frame(words[offsets[f] : ends[f]], min(FRAME, n - f * FRAME)) for f in frames]
    return np.concatenate(parts)[first - frames[0] * FRAME : last - frames[0] * FRAME]
