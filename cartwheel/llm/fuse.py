"""Binary fuse filters: static sets of 64-bit keys in about 9 bits each, for tests without false negatives.

A key belongs to three slots in neighbouring segments of a table of bytes, and is taken to be in the set when the
three bytes XOR to its fingerprint; one in 256 other keys passes too.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QII")       # seed, segment length, number of segments
_GROW = 1.23                          # slots per key, and more for small sets


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """The keys, scrambled by a seed so that a set which can't be laid out gets another chance."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, length: int, segments: int) -> np.ndarray:
    """Each key's three slots: one in each of three neighbouring segments, as columns."""
    first = ((h >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)).astype(np.int64) * length
    mask = np.uint64(length - 1)
    return np.stack([first + k * length + ((h >> np.uint64(18 * k // 2)) & mask).astype(np.int64) for k in range(3)])


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32)) ^ (h >> np.uint64(51))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter of the distinct ``keys``.

    Keys are peeled off in rounds, each at a slot that no other remaining key uses; in the opposite
    order, each key's slot can then be set without changing what was set for others.
    """
    keys = np.unique(keys.astype(np.uint64))
    length = 1 << max(2, min(18, int(np.log(max(2, len(keys))) / np.log(3.33) + 2.25)))
    for seed in range(1, 1000):
        slack = max(_GROW, 0.875 + 0.25 * np.log(1e6) / np.log(max(2, len(keys)))) + seed * 0.02
        segments = max(3, int(np.ceil(len(keys) * slack / length)) + 2)
        h = _mixed(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        slots = _slots(h, length, segments)
        used = np.bincount(slots.ravel(), minlength=length * segments)
        users = np.zeros(length * segments, np.int64)         # XOR of the keys at a slot: the key itself where it is alone
        for row in slots:
            np.bitwise_xor.at(users, row, np.arange(len(keys)))
        rounds, left, at = [], len(keys), np.flatnonzero(used == 1)
        while len(at):
            peeled, one = np.unique(users[at], return_index=True)
            rounds.append((peeled, at[one]))
            left -= len(peeled)
            for row in slots[:, peeled]:
                np.subtract.at(used, row, 1)
                np.bitwise_xor.at(users, row, peeled)
            touched = np.unique(slots[:, peeled])
            at = touched[used[touched] == 1]
        if not left:
            break
    else:
        raise RuntimeError("no seed lays these keys out")
    table, prints = np.zeros(length * segments, np.uint8), _prints(h)
    for peeled, at in reversed(rounds):
        others = table[slots[:, peeled]]
        table[at] = prints[peeled] ^ others[0] ^ others[1] ^ others[2]
    return _HEADER.pack(seed, length, segments) + table.tobytes()


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; True for every key it was built from."""
    seed, length, segments = _HEADER.unpack_from(data)
    h = _mixed(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
    found = np.frombuffer(data, np.uint8, offset=_HEADER.size)[_slots(h, length, segments)]
    return found[0] ^ found[1] ^ found[2] == _prints(h)
