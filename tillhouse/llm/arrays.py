"""Helpers for the Arrow and NumPy arrays that tasks work on."""

from __future__ import annotations

import itertools
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# What a row is taken to cost beside its text, so that empty texts too fill a group.
ROW_OVERHEAD_BYTES = 64

# Steps whose working arrays are many times their input take it in runs of this size.
RUN_BYTES = 1 << 20

_PART_HEADER = "<cQ"
_PART_HEADER_BYTES = struct.calcsize(_PART_HEADER)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """The same rows in the same order, in tables that end with the ``text`` that fills ``max_bytes``."""
    waiting, room = [], max_bytes
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            waiting.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.Table.from_batches(waiting)
                waiting, room = [], max_bytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each offset and the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flat(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or the numbers of lists end to end, and the offsets between them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_nested(values.type):
        data = values.values.to_numpy()
        offsets = values.offsets.to_numpy()
    else:
        values = values.cast(pa.large_binary())
        _, offset_buffer, data_buffer = values.buffers()
        data = np.frombuffer(data_buffer or b"", np.uint8)
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def build_ragged_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat``, without a copy: byte strings from bytes, and lists from other numbers."""
    if data.dtype == np.uint8:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(offsets, data)


def runs(values: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Successive slices of texts or lists, each ending with the one that fills ``RUN_BYTES``."""
    for chunk in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        data, offsets = flat(chunk)
        _, starts = np.unique(
            offsets[:-1] * data.itemsize // RUN_BYTES, return_index=True
        )
        yield from (
            chunk[start:stop]
            for start, stop in itertools.pairwise([*starts, len(chunk)])
        )


def encode_by_frequency(
    values: pa.Array, counts: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, most frequent first, and each value's place among them."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes, counts), kind="stable")
    return encoded.dictionary.take(order), np.argsort(order).astype(np.int32)[codes]


def split_and_encode_texts(
    text_runs: Iterable[pa.Array], cuts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, pa.Array]:
    """Cut texts before the bytes that ``cuts`` finds: the distinct parts, and each text as a list of their places."""
    found, codes, lengths = [], [], []
    for data, offsets in map(flat, text_runs):
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[cuts(data)] = is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        encoded = pc.dictionary_encode(build_ragged_array(data, edges))
        found.append(encoded.dictionary)
        codes.append(encoded.indices.to_numpy())
        lengths.append(np.diff(np.searchsorted(edges, offsets)))
    parts, places = encode_by_frequency(
        pa.concat_arrays(found),
        np.concatenate([np.bincount(of_run) for of_run in codes]),
    )
    placed = [
        places[start:][of_run]
        for start, of_run in zip(
            lengths_to_offsets([len(some) for some in found]), codes
        )
    ]
    return parts, build_ragged_array(
        np.concatenate(placed), lengths_to_offsets(np.concatenate(lengths))
    )


def gather_and_concat(places: pa.Array, entries: pa.Array) -> pa.Array:
    """Each list of ``places`` replaced by the lists or byte strings that ``entries`` has there, joined."""
    codes, offsets = flat(places)
    data, entry_offsets = flat(entries.take(codes))
    return build_ragged_array(data, entry_offsets[offsets])


def pack(values: pa.Array | np.ndarray) -> bytes:
    """Numbers, byte strings or lists of numbers, without nulls, as one compressed value.

    The numbers' bytes are laid out by significance, so that small numbers take little room.
    """
    if isinstance(values, np.ndarray) or pa.types.is_primitive(values.type):
        parts = [np.ascontiguousarray(values)]
    else:
        data, offsets = flat(values)
        parts = [data, np.diff(offsets).astype(np.uint32)]
    # Text repays a harder search for repeats. Each plane is coded on its own, as their statistics differ.
    compressor = zstandard.ZstdCompressor(5 if parts[0].dtype == np.uint8 else 1)
    stream = compressor.compressobj(
        sum(_PART_HEADER_BYTES + part.nbytes for part in parts)
    )
    chunks = []
    for part in parts:
        chunks.append(
            stream.compress(
                struct.pack(_PART_HEADER, part.dtype.char.encode(), part.nbytes)
            )
        )
        for plane in part.view(np.uint8).reshape(-1, part.itemsize).T:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> pa.Array:
    """The values that were packed."""
    raw = zstandard.decompress(packed)
    start = 0
    parts = []
    while start < len(raw):
        code, size = struct.unpack_from(_PART_HEADER, raw, start)
        kind = np.dtype(code.decode())
        start = start + _PART_HEADER_BYTES
        planes = np.frombuffer(raw, np.uint8, size, start).reshape(kind.itemsize, -1)
        parts.append(np.stack(planes, axis=1).reshape(-1).view(kind))
        start += size
    return (
        pa.array(parts[0])
        if len(parts) == 1
        else build_ragged_array(parts[0], lengths_to_offsets(parts[1]))
    )
