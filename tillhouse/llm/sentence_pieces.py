"""SentencePiece encoding over deduplicated text chunks, and decoding.

Normalization replaces each space with a word boundary marker. If no piece has a marker after a
non-marker character, pieces never cross the start of a run of markers. Text is split into chunks at
those boundaries, each distinct chunk is encoded once per corpus, and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    split_and_encode_texts,
    gather_and_concat,
    flat,
    build_ragged_array,
    runs,
)
from tillhouse.llm.blocks import (
    Arrays,
    ShardedVocabulary,
    finalize_blocks,
    store_blocks,
)
from tillhouse.llm.rows import texts

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A serialized normalizer_spec with no character map, no dummy prefix and no whitespace removal.
# Appending it to a model overrides these settings, so chunks are not normalized twice.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_CHUNKS_PER_BATCH = 10_000


def encode(
    docs: DataFrame,
    model_file: str,
    add_begin: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the ``sentencepiece`` library without sampling.

    ``round_trip`` also adds the ``decoded`` column that ``decode`` would, within the same task. The
    model file is read on the driver. Raises ``ValueError`` if any piece spans multiple words.

    A null or empty text gets only the requested BOS and EOS ids, and long texts are not truncated.
    Each input row yields one output row, even if its id is null or duplicated.
    """
    model = Path(model_file).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if any(
        WORD_BOUNDARY_MARKER
        in processor.id_to_piece(piece_id).lstrip(WORD_BOUNDARY_MARKER)
        for piece_id in range(len(processor))
    ):
        raise ValueError("this model has pieces that span words")
    prefix_ids = [processor.bos_id()] * add_begin
    suffix_ids = [processor.eos_id()] * add_end
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def split_into_chunks(block: pa.Table) -> Arrays:
        normalize = SentencePieceProcessor(model_proto=model_broadcast.value).normalize
        batches = runs(block["text"].cast(pa.binary()))
        chunks, chunk_indices = split_and_encode_texts(
            (pa.array(normalize(batch.to_pylist()), pa.binary()) for batch in batches),
            _find_chunk_starts,
        )
        return {"chunks": chunks, "places": chunk_indices}

    def encode_chunks(chunks: pa.Array, _: np.ndarray) -> pa.Array:
        encoder = SentencePieceProcessor(
            model_proto=model_broadcast.value + _NO_NORMALIZATION, num_threads=1
        )
        batches = (
            chunks.slice(start, _CHUNKS_PER_BATCH).to_pylist()
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        return pa.chunked_array(
            map(encoder.encode, batches), pa.large_list(pa.int32())
        ).combine_chunks()

    def assemble_token_ids(places: pa.Array, chunk_ids: pa.Array) -> Iterator[Arrays]:
        decoder = SentencePieceProcessor(model_proto=model_broadcast.value)
        for batch in runs(places):
            ids = _add_special_tokens(
                gather_and_concat(batch, chunk_ids), prefix_ids, suffix_ids
            )
            yield (
                {"ids": ids, "decoded": _decode_ids(ids, decoder)}
                if round_trip
                else {"ids": ids}
            )

    blocks = store_blocks(texts(docs), split_into_chunks, ["chunks", "places"])
    chunk_ids = ShardedVocabulary(blocks, "chunks").compute(encode_chunks)
    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return finalize_blocks(
        blocks, ["places"], {"chunk_ids": chunk_ids}, assemble_token_ids, schema
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column to text, adding or replacing the ``decoded`` column.

    BOS, EOS and null ids are skipped. A null or empty list decodes to the empty string.
    """
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        return (_decode_ids(id_lists, processor) for id_lists in batches)

    return encoded.withColumn(
        "decoded", decode_batches(coalesce(col("ids").cast("array<int>"), array()))
    )


def _decode_ids(id_lists: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    non_null_ids = (ids.values.drop_null().to_numpy() for ids in id_lists)
    return pa.array(
        (processor.decode(ids) if len(ids) else "" for ids in non_null_ids), pa.string()
    )


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of word boundary markers in normalized text."""
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(data[:-2] == first_byte)
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == second_byte)
        & (data[marker_offsets + 2] == third_byte)
    ]
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]


def _add_special_tokens(
    id_lists: pa.Array, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.Array:
    """Prepend ``prefix_ids`` and append ``suffix_ids`` (at most one id each) to every list."""
    ids, offsets = flat(id_lists)
    for special_ids, boundaries in (
        (prefix_ids, slice(None, -1)),
        (suffix_ids, slice(1, None)),
    ):
        if special_ids:
            ids = np.insert(ids, offsets[boundaries], special_ids[0])
            offsets = offsets + np.arange(len(offsets))
    return build_ragged_array(ids, offsets)
