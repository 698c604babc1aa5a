"""A minimal perfect hash over 64-bit keys: n keys map to the slots 0 to n - 1, each to its own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2
BLOCK_BITS = 256


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys (the finaliser of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Levels of bit maps. A key belongs to the first level where it met no other key.

    Its slot is the number of set bits before its own bit over all levels.
    Each level keeps more than half of its keys, so a lookup looks at two
    levels on average, however many keys there are. Counts of the bits before
    every block are stored too, so a slot costs the bytes of one block.
    """

    sizes: np.ndarray      # bits of each level; every level begins with a block of its own
    bits: np.ndarray       # all levels, packed, blocks x bytes
    before: np.ndarray     # set bits before each block

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Keys must be distinct; equal keys could never be parted."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys are not distinct")
        sizes, levels = [], []
        while len(keys):
            size = BITS_PER_KEY * len(keys) + 1
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(np.pad(alone, (0, -size % BLOCK_BITS))))
            keys = keys[~alone[at]]
        bits = np.concatenate([*levels, np.empty(0, np.uint8)]).reshape(-1, BLOCK_BITS // 8)
        held = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        return cls(np.array(sizes, np.int64), bits, np.cumsum(held) - held)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not indexed gets some slot or -1."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        first_block = 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (mixed(keys[rest], level) % np.uint64(size)).astype(np.int64)
            block, bit = first_block + at // BLOCK_BITS, at % BLOCK_BITS
            rows = self.bits[block]
            own = np.take_along_axis(rows, (bit // 8)[:, None], axis=1)[:, 0] >> (7 - bit % 8).astype(np.uint8) & 1 == 1
            rows, block, bit = rows[own], block[own], bit[own]
            earlier = np.clip(bit[:, None] - np.arange(0, BLOCK_BITS, 8), 0, 8)     # bits that count in each byte
            masked = rows & (0xFF00 >> earlier & 0xFF).astype(np.uint8)
            found[rest[own]] = self.before[block] + np.bitwise_count(masked).sum(axis=1, dtype=np.int64)
            rest = rest[~own]
            first_block += -(-size // BLOCK_BITS)
        return found

    def to_bytes(self) -> bytes:
        counts = np.array([len(self.sizes), len(self.bits)], "<i8")
        return b"".join(part.tobytes() for part in (counts, self.sizes.astype("<i8"), self.before.astype("<i8"), self.bits))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        levels, blocks = np.frombuffer(data, "<i8", 2).tolist()
        numbers = np.frombuffer(data, "<i8", levels + blocks, 16)
        bits = np.frombuffer(data, np.uint8, offset=16 + 8 * (levels + blocks))
        return cls(numbers[:levels], bits.reshape(-1, BLOCK_BITS // 8), numbers[levels:])
