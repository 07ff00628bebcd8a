"""Minimal perfect hashing: n known keys, given by distinct 64-bit hashes, get the slots 0 to n - 1.

Each key belongs to a bucket whose displacement sends it to a slot of its own. A lookup reads one
displacement and computes the slot, however many keys there are. Whether a key is among the known ones
must be told from what the caller stores in the slot.
"""

from __future__ import annotations

import numpy as np

from clickwise.llm.text_arrays import mix

#: Mean number of keys that share a displacement.
BUCKET_KEYS = 2
#: Set in a displacement that is the slot itself.
_DIRECT = np.uint32(1 << 31)


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % n


def _places(hashes: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    places = (mix(hashes + displacements.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) % np.uint64(n)).astype(np.int64)
    return np.where(displacements & _DIRECT, displacements & ~_DIRECT, places)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """Displacements that send distinct hashes to distinct slots 0 to len(hashes) - 1.

    Buckets are settled from the fullest to the emptiest, each by the first displacement
    that finds free slots for all its keys. Buckets of one key get the slots left over.
    """
    n = len(hashes)
    buckets = n // BUCKET_KEYS + 1
    owner = _buckets(hashes, buckets)
    order = np.argsort(owner, kind="stable")
    hashes, sizes = hashes[order], np.bincount(owner, minlength=buckets)
    firsts = np.cumsum(sizes) - sizes
    displacements, taken = np.zeros(buckets, np.uint32), np.zeros(n, bool)
    for size in range(int(sizes.max(initial=0)), 1, -1):
        waiting = np.flatnonzero(sizes == size)
        step = 0
        while len(waiting):
            # all waiting buckets try the same displacement; of those that clash, the first goes ahead
            places = _places(hashes[firsts[waiting][:, None] + np.arange(size)], np.uint32([[step]]), n)
            free = ~taken[places].any(1)
            inner = np.sort(places, 1)
            free &= (inner[:, 1:] != inner[:, :-1]).all(1)
            rows = np.flatnonzero(free)
            _, first = np.unique(places[rows].ravel(), return_index=True)
            unclaimed = np.zeros(len(rows) * size, bool)
            unclaimed[first] = True
            won = rows[unclaimed.reshape(-1, size).all(1)]
            taken[places[won].ravel()] = True
            displacements[waiting[won]] = step
            waiting = np.delete(waiting, won)
            step += 1
    displacements[sizes == 1] = np.flatnonzero(~taken).astype(np.uint32) | _DIRECT
    return displacements


def slots_of(hashes: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash among ``n`` > 0 known keys; hashes of unknown keys get any slot."""
    return _places(hashes, displacements[_buckets(hashes, len(displacements))], n)
