"""Pack billions of small records into compressed blocks for shuffling.

The overhead of a Spark row is larger than the word or hash it holds. Each task therefore emits one
row per bucket for each input batch, containing all of that batch's records for the bucket.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from kerbside.llm.arrays import (
    binary_array,
    flatten_bytes,
    group_offsets,
    lengths_to_offsets,
)

PACKED_RECORDS_SCHEMA = "bucket bigint, records bigint, content binary"

Columns = dict[str, np.ndarray]


def pack(
    schema: dict[str, type],
    buckets: np.ndarray,
    columns: Columns,
    strings: pa.Array | None = None,
) -> pa.RecordBatch:
    """Pack the numeric ``schema`` fields and optional strings as ``PACKED_RECORDS_SCHEMA`` rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    fields = [
        columns[name].astype(dtype, copy=False)[order] for name, dtype in schema.items()
    ]
    if strings is not None:
        data, string_offsets = flatten_bytes(strings.take(order))
        fields.append(np.diff(string_offsets).astype(np.int32))

    offsets = group_offsets(buckets)
    compressor = zstandard.ZstdCompressor()
    payloads = []
    for start, stop in pairwise(offsets):
        buffers = [field[start:stop] for field in fields]
        if strings is not None:
            buffers.append(data[string_offsets[start] : string_offsets[stop]])
        payloads.append(compressor.compress(b"".join(buffers)))
    arrays = [buckets[offsets[:-1]], np.diff(offsets), pa.array(payloads, pa.binary())]
    return pa.record_batch(arrays, names=["bucket", "records", "content"])


def _deserialize(
    schema: dict[str, type], packed: pa.Table | pa.RecordBatch
) -> tuple[Columns, bytes]:
    offsets = lengths_to_offsets(packed["records"].to_numpy())
    columns = {name: np.empty(offsets[-1], dtype) for name, dtype in schema.items()}
    decompressor = zstandard.ZstdDecompressor()
    string_chunks = []
    for (start, stop), payload in zip(
        pairwise(offsets), packed["content"], strict=True
    ):
        content = decompressor.decompress(payload.as_buffer())
        bytes_read = 0
        for column in columns.values():
            column[start:stop] = np.frombuffer(
                content, column.dtype, stop - start, bytes_read
            )
            bytes_read += (stop - start) * column.itemsize
        string_chunks.append(content[bytes_read:])
    return columns, b"".join(string_chunks)


def unpack(schema: dict[str, type], packed: pa.Table) -> Columns:
    """Unpack records that were packed without strings."""
    return _deserialize(schema, packed)[0]


def unpack_strings(
    schema: dict[str, type], packed: pa.RecordBatch
) -> tuple[Columns, pa.Array]:
    """Unpack records that were packed with strings, returning the numeric columns and strings."""
    columns, data = _deserialize(schema | {"_length": np.int32}, packed)
    offsets = lengths_to_offsets(columns.pop("_length"))
    return columns, binary_array(np.frombuffer(data, np.uint8), offsets)
