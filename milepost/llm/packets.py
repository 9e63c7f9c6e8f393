"""Shuffle large numbers of small records as binary packets, with one row per batch and shard.

Spark then shuffles little more than the raw record bytes and avoids per-record hashing and sorting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from milepost.llm.batches import run_starts

PACKET_SCHEMA = "shard long, packet binary"


def pack_records(
    shards: np.ndarray, dtype: np.dtype, *columns: np.ndarray
) -> pa.RecordBatch:
    """Serialise `columns` as `dtype` records and return one binary `packet` per `shard`."""
    order = np.argsort(shards, kind="stable")
    records = np.empty(len(order), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column[order]
    starts = run_starts(shards[order])
    offsets = (np.append(starts, len(order)) * dtype.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    packets = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        [shards[order[starts]].astype(np.int64), packets], ["shard", "packet"]
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each hashed key, using the narrowest dtype because it sorts fastest."""
    return (keys % num_shards).astype(np.min_scalar_type(num_shards))


def iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield the shard and packet of each row."""
    for batch in batches:
        for shard, packet in zip(batch["shard"].to_pylist(), batch["packet"]):
            yield shard, packet.as_py()


def iter_shard_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard with all its records. The packets must be sorted by shard."""
    for shard, rows in groupby(iter_packets(batches), itemgetter(0)):
        yield shard, np.frombuffer(b"".join(packet for _, packet in rows), dtype)
