"""Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, bytes_at_once: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts with about ``bytes_at_once`` together, so that memory doesn't follow their number."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(sizes // bytes_at_once)) + 1).tolist(), len(texts)]
    return ((i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


def packed(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value, much smaller than rows that a shuffle compresses by itself."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.RecordBatch:
    """The rows that :func:`packed` made a value of."""
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def pack_by(column: str, bytes_held: int = 1 << 26):
    """Makes a function for ``mapInArrow`` that packs rows with the same number in ``column``: that column and ``packed``.

    A task packs again after each ``bytes_held``, so a number can come more than once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def parts() -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(held)
            held.clear()
            numbers = rows[column].to_numpy()
            order = np.argsort(numbers, kind="stable")
            starts = np.flatnonzero(np.diff(numbers[order], prepend=-1))
            for own in np.split(order, starts[1:]):
                value = packed(rows.take(pa.array(own)).drop_columns([column]))
                yield pa.RecordBatch.from_arrays([rows[column].take(pa.array(own[:1])), pa.array([value], pa.binary())], [column, "packed"])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(b.nbytes for b in held) > bytes_held:
                yield from parts()
        if held:
            yield from parts()

    return pack
