"""A minimal perfect hash index: finds the record of a key in constant time without storing the keys.

Keys fall into small buckets. For each bucket a displacement is searched that sends all its keys to
free slots, largest buckets first; buckets of one key are simply given a slot that is left. Every
slot keeps a fingerprint of its key, so that a key which is not in the index is recognised but for
one chance in 2**32.
"""

from __future__ import annotations

import numpy as np

KEYS_PER_BUCKET = 4
#: Marks a displacement that is itself the slot of the bucket's only key.
DIRECT = np.uint32(1 << 31)


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = values.astype("u8") + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _displaced(hashes: np.ndarray, displacement: np.ndarray | int, slots: int) -> np.ndarray:
    return (mix(hashes ^ np.asarray(displacement).astype("u8"), 3) % np.uint64(slots)).astype("i8")


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Displacements per bucket, fingerprints per slot, and the slot of each key. The keys must be distinct."""
    n = len(keys)
    if not n:
        return np.zeros(0, "u4"), np.zeros(0, "u4"), np.zeros(0, "i8")
    hashes = mix(keys, 1)
    n_buckets = -(-n // KEYS_PER_BUCKET)
    buckets = (mix(keys, 2) % np.uint64(n_buckets)).astype("i8")
    displacements, slots = np.zeros(n_buckets, "u4"), np.empty(n, "i8")
    taken = np.zeros(n, bool)
    members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets, minlength=n_buckets))[:-1])
    order = sorted(range(n_buckets), key=lambda b: -len(members[b]))
    for bucket in order:
        own = members[bucket]
        if len(own) < 2:
            break
        tried = 0
        while True:
            places = _displaced(hashes[own][None, :], np.arange(tried, tried + 16)[:, None], n)
            ordered = np.sort(places, axis=1)
            fits = ~taken[places].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                first = int(fits.argmax())
                displacements[bucket], slots[own] = tried + first, places[first]
                taken[places[first]] = True
                break
            tried += 16
    alone = [bucket for bucket in order if len(members[bucket]) == 1]
    left = np.flatnonzero(~taken)
    displacements[alone] = left.astype("u4") | DIRECT
    slots[[members[bucket][0] for bucket in alone]] = left
    fingerprints = np.empty(n, "u4")
    fingerprints[slots] = fingerprint(keys)
    return displacements, fingerprints, slots


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 4) >> np.uint64(32)).astype("u4")


def find(keys: np.ndarray, displacements: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 for a key that the index does not hold."""
    if not len(fingerprints):
        return np.full(len(keys), -1, "i8")
    moved = displacements[(mix(keys, 2) % np.uint64(len(displacements))).astype("i8")]
    slots = np.where(
        moved & DIRECT, (moved & ~DIRECT).astype("i8"), _displaced(mix(keys, 1), moved, len(fingerprints))
    )
    return np.where(fingerprints[slots] == fingerprint(keys), slots, -1)
