"""How often items occur in a corpus, counted by hash in a table of fixed size.

Every task counts into its own table and hands it on in chunks; chunks are added
up per position. Items that share a slot are counted together, so a count is
never too low. It serves to order items by rarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLOTS, _CHUNK = 1 << 20, 1 << 15
CHUNKS = "chunk int, counts binary"


class HashCounts:
    """Occurrences of 64-bit hashes seen by one task."""

    def __init__(self):
        self.counts = np.zeros(SLOTS, np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        self.counts += np.bincount(slots(hashes), minlength=SLOTS).astype(np.uint32)

    def chunks(self) -> pd.DataFrame:
        parts = self.counts.reshape(-1, _CHUNK)
        return pd.DataFrame({"chunk": range(len(parts)), "counts": [c.tobytes() for c in parts]})


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def total_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' tables (``CHUNKS``); counts stop at 2^32 - 1."""

    def add(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_CHUNK, np.uint64)
        for frame in frames:
            for part in frame["counts"]:
                total += np.frombuffer(part, np.uint32)
        yield pd.DataFrame({"chunk": [key[0]], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    total = np.zeros((SLOTS // _CHUNK, _CHUNK), np.uint32)
    for chunk, counts in parts.groupBy("chunk").applyInPandas(add, CHUNKS).collect():
        total[chunk] = np.frombuffer(counts, np.uint32)
    return total.ravel()
