"""Words of a text and hashes of its word windows, computed with numpy on one text at a time.

A word is a longest run of bytes other than the ASCII white-space characters
(space and 0x09 to 0x0D).  Every function takes UTF-8 bytes, so a window's hash
depends on its words alone and not on the white space between them.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.RandomState(20240229).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) > n:
        return _powers[0], _powers[1]
    size = max(1 << 16, 1 << n.bit_length())
    made = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        made.append(np.cumprod(row, dtype=np.uint64))
    if size <= 1 << 20:  # longer ones are made anew, so that one huge text holds no memory
        _powers[:] = made
    return made[0], made[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all bits stirred, so that any part of them is evenly spread."""
    h = hashes ^ (hashes >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, in text order.

    Fewer words than ``width`` have no window.  Each hash is the difference of two
    sums over the text, so the cost does not depend on ``width``.
    """
    if len(words) < width:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.empty_like(ends)
    starts[0] = 0
    starts[1:] = ends[:-1] + 1
    powers, inverse = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    first = starts[: len(words) - width + 1]
    return mixed((sums[ends[width - 1:]] - sums[first]) * inverse[first])


def covered_words(windows: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a marked window; ``windows`` is True at the marked starts."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[: len(windows)] += windows
    steps[width: width + len(windows)] -= windows
    return np.cumsum(steps[:n_words]) > 0
