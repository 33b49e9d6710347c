"""Cuckoo filters of 128-bit digests (Fan et al., 2014), each for one shard of them."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4  # in each bucket
KICKS = 500
_MIX = 0x9E3779B97F4A7C15


def _spread(prints):
    """A number from a fingerprint that tells its two buckets apart; works on ints and on uint64 arrays."""
    return (prints * _MIX & 0xFFFFFFFFFFFFFFFF) >> 32 if isinstance(prints, int) else prints * np.uint64(_MIX) >> np.uint64(32)


def _places(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bucket, still to be cut to the filter's size, and 32-bit fingerprint, never 0, of rows of two signed numbers."""
    parts = np.ascontiguousarray(digests).view(np.uint64)
    return parts[:, 0] & np.uint64(0xFFFFFFFF), np.maximum(parts[:, 1] & np.uint64(0xFFFFFFFF), np.uint64(1))


def sized(count: int) -> np.ndarray:
    """An empty filter with room for ``count`` digests and half as many again."""
    return np.zeros((1 << max(0, (count * 3 // 2 // SLOTS).bit_length()), SLOTS), np.uint32)


def changed(slots: np.ndarray, leave: np.ndarray, enter: np.ndarray) -> np.ndarray:
    """The filter after some digests have left and others have come in.

    Each digest must enter once and leave only after it has entered. In a very
    full filter a fingerprint may find no place; its digest is then reported
    as absent.
    """
    flat, last = slots.ravel().tolist(), len(slots) - 1
    chance = random.Random(0)

    def put(bucket: int, old: int, new: int) -> bool:
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if flat[at] == old:
                flat[at] = new
                return True
        return False

    for bucket, print_ in zip(*(p.tolist() for p in _places(leave))):
        bucket &= last
        put(bucket, print_, 0) or put(bucket ^ _spread(print_) & last, print_, 0)
    for bucket, print_ in zip(*(p.tolist() for p in _places(enter))):
        bucket &= last
        for _ in range(KICKS):
            if put(bucket, 0, print_) or put(bucket ^ _spread(print_) & last, 0, print_):
                break
            at = bucket * SLOTS + chance.randrange(SLOTS)
            flat[at], print_ = print_, flat[at]
            bucket ^= _spread(print_) & last
    return np.array(flat, np.uint32).reshape(slots.shape)


class FilterSet:
    """The filters of all shards, asked for many digests at once. A shard without a filter holds nothing."""

    def __init__(self, filters: dict[int, np.ndarray], shard_bits: int):
        self.shift = 64 - shard_bits
        self.first = np.zeros(1 << shard_bits, np.int64)
        self.last = np.zeros(1 << shard_bits, np.uint64)
        parts, size = [np.zeros((1, SLOTS), np.uint32)], 1
        for shard, slots in filters.items():
            self.first[shard], self.last[shard] = size, len(slots) - 1
            parts.append(slots)
            size += len(slots)
        self.slots = np.concatenate(parts)

    def holds(self, digests: np.ndarray) -> np.ndarray:
        bucket, prints = _places(digests)
        shard = digests[:, 0].view(np.uint64) >> np.uint64(self.shift) if self.shift < 64 else np.zeros(len(digests), np.uint64)
        first, last = self.first[shard.astype(np.int64)], self.last[shard.astype(np.int64)]
        here = self.slots[first + (bucket & last).astype(np.int64)]
        there = self.slots[first + ((bucket ^ _spread(prints)) & last).astype(np.int64)]
        return ((here == prints[:, None]) | (there == prints[:, None])).any(axis=1)
