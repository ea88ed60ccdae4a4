"""Sorted tables of numbers that Spark writes and workers map into memory.

Tasks write Arrow files below the shared folder. A worker maps a file where it
lies if the folder is part of its file system; from other stores it takes a copy
into an unnamed temporary file first, which vanishes with the worker.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs


class Shard(NamedTuple):
    """A written run of rows; ``first`` is its smallest key."""

    path: str
    first: int
    rows: int


def write_shard(folder: str, columns: dict[str, np.ndarray]) -> Shard:
    """Write rows sorted by their first column under a new name, so that retried tasks never collide."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_pydict({n: pa.array(c) for n, c in columns.items()})
    with store.open_output_stream(f"{base}/{name}") as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    keys = next(iter(columns.values()))
    return Shard(f"{folder}/{name}", int(keys[0]), len(keys))


@lru_cache(maxsize=4096)
def _mapped(path: str) -> dict[str, np.ndarray]:
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        source = pa.memory_map(name)
    else:
        with store.open_input_stream(name) as remote, tempfile.NamedTemporaryFile() as copy:
            shutil.copyfileobj(remote, copy)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {n: c.to_numpy() for n, c in zip(batch.schema.names, batch.columns)}


class MappedTable:
    """Shards in ascending order of their keys, read as one table."""

    def __init__(self, shards: list[Shard]):
        self.shards = sorted(shards, key=lambda s: s.first)
        self.offsets = np.concatenate([[0], np.cumsum([s.rows for s in self.shards], dtype=np.int64)])

    def find(self, keys: np.ndarray, column: str) -> np.ndarray:
        """Row number of each of the ascending ``keys`` in the sorted ``column``, -1 if it isn't there."""
        found = np.full(len(keys), -1, np.int64)
        cuts = np.searchsorted(keys, [s.first for s in self.shards])
        for shard, offset, a, b in zip(self.shards, self.offsets, cuts, [*cuts[1:], len(keys)]):
            if a < b:
                own = _mapped(shard.path)[column]
                at = np.searchsorted(own, keys[a:b])
                there = own[np.minimum(at, len(own) - 1)] == keys[a:b]
                found[a:b] = np.where(there, at + offset, -1)
        return found

    def take(self, rows: np.ndarray, column: str) -> np.ndarray:
        """Values of the ascending ``rows``; 0 for row -1."""
        values = np.zeros(len(rows), np.float64)
        cuts = np.searchsorted(rows, self.offsets)
        for shard, offset, a, b in zip(self.shards, self.offsets, cuts, cuts[1:]):
            if a < b:
                values[a:b] = _mapped(shard.path)[column][rows[a:b] - offset]
        return values
