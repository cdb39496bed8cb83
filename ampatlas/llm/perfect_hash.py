"""A minimal perfect hash of byte strings by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest


class MinimalPerfectHash:
    """Maps ``n`` distinct keys one-to-one onto slots 0 to ``n`` - 1. Unknown keys map to an arbitrary valid slot.

    Keys are hashed into small buckets. Each bucket stores a multiplier that maps all its keys to free slots or, if it
    has a single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = set(map(xxh3_64_intdigest, keys))
        if not keys or len(hashes) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        num_slots, buckets = len(keys), defaultdict(list)
        for key_hash in sorted(hashes):
            buckets[key_hash % num_slots].append(key_hash)

        self._displacements = np.ones(num_slots, np.int32)
        free_slots = set(range(num_slots))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_hashes) == 1:
                self._displacements[bucket] = ~free_slots.pop()
                continue
            for multiplier in count(1):
                slots = {
                    (key_hash * multiplier % 2**64 >> 32) % num_slots
                    for key_hash in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    break
            self._displacements[bucket] = multiplier
            free_slots -= slots

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        num_slots = len(self._displacements)
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        displacements = self._displacements[hashes % num_slots]
        displaced_slots = (hashes * displacements.astype(np.uint64) >> 32) % num_slots
        return np.where(
            displacements < 0, ~displacements, displaced_slots.astype(np.int64)
        )
