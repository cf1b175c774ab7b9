"""Pack many small NumPy records into a few binary rows to reduce shuffle overhead.

Each task buffers its records and emits one row per destination shard. With few records per shard
this is no worse than one row per record; with many, it avoids most of Spark's per-row overhead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varitide.llm.arrays import flatten_bytes, changes, iter_grouped_chunks

SHUFFLE_BLOCK_SCHEMA = "shard long, records binary"
_BUFFER_BYTES = 32 * 2**20


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate a task's arrays into non-empty chunks of bounded size."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            buffer = [np.concatenate(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffered_bytes:
        yield np.concatenate(buffer)


def pack(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(changes(shard_ids[order]))
    offsets = np.append(shard_starts, len(order)).astype(np.int32) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed_records = pa.Array.from_buffers(pa.binary(), len(shard_starts), buffers)
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]], "records": packed_records}
    )


def repartition_by_shard(df: DataFrame, num_partitions: int) -> DataFrame:
    """Assign shards to partitions round-robin, since hashing so few keys would cause skew."""
    return df.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("shard")


def unpack_shards(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield records from `repartition_by_shard` output, one or a few complete shards at a time."""
    for chunk in iter_grouped_chunks(batches, "shard", "records"):
        yield flatten_bytes(chunk["records"])[0].view(record_dtype)
