"""Per-document token counts, computed without materializing token ids.

A tokenizer splits text into pre-tokens and tokenizes each independently. The token count of each
distinct pre-token is therefore computed once per corpus, joined to every document's pre-token
frequencies, and summed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    split_and_encode_texts,
    gather_and_concat,
    flat,
    build_ragged_array,
    encode_by_frequency,
    runs,
    sum_segments,
)
from tillhouse.llm.blocks import (
    Arrays,
    ShardedVocabulary,
    finalize_blocks,
    store_blocks,
)
from tillhouse.llm.rows import texts

# Sentinel for any special token, which always counts as one token. Real pre-tokens are never empty.
_SPECIAL_TOKEN_PLACEHOLDER = ""

# Lookup table of bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_PROBE_WORDS = ("It's", " 1,024  ", " naïve\n\n", " words.\t", " ...", " END ")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token in the text counts as one token. The JSON file
    is read on the driver. Raises ``ValueError`` if the pre-tokenizer does not split at the space
    before each word.

    A null or empty text has no tokens, and long texts are not truncated. Each input row yields one
    output row, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _TwoStageTokenizer(tokenizer_json).require_separate_words()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_block(block: pa.Table) -> Arrays:
        return _count_pre_tokens(
            block["text"], _TwoStageTokenizer(tokenizer_broadcast.value)
        )

    def count_pieces(pre_tokens: pa.Array, _: np.ndarray) -> pa.Array:
        return pa.array(
            map(
                _TwoStageTokenizer(tokenizer_broadcast.value).count,
                pre_tokens.cast(pa.large_string()).to_pylist(),
            ),
            pa.int32(),
        )

    document_fields = ["n_bytes", "gaps", "frequencies"]
    blocks = store_blocks(texts(docs), count_block, ["pre_tokens", *document_fields])
    piece_counts = ShardedVocabulary(blocks, "pre_tokens").compute(count_pieces)
    return finalize_blocks(
        blocks,
        document_fields,
        {"pieces": piece_counts},
        _summed,
        "n_bytes long, n_tokens long",
    )


class _TwoStageTokenizer:
    """Tokenizer wrapper that exposes pre-tokenization and subword tokenization as separate stages."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else None
        )
        self._segment = tokenizer.model.tokenize
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._specials.split(text):
            pre_tokens += [
                pre_token for pre_token, _ in self._cut(self._normalize(part))
            ]
            pre_tokens.append(_SPECIAL_TOKEN_PLACEHOLDER)
        return pre_tokens[:-1]

    def count(self, pre_token: str) -> int:
        return (
            1
            if pre_token == _SPECIAL_TOKEN_PLACEHOLDER
            else len(self._segment(pre_token))
        )

    def require_separate_words(self) -> None:
        if not self._cut or self.pre_tokens("".join(_PROBE_WORDS)) != sum(
            map(self.pre_tokens, _PROBE_WORDS), []
        ):
            raise ValueError(
                "this tokenizer does not cut text at the space before a word"
            )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces whose next byte cannot start a whitespace character."""
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]]


def _count_pre_tokens(
    text_column: pa.ChunkedArray, pieces: _TwoStageTokenizer
) -> Arrays:
    """Return a block's distinct pre-tokens and their frequencies in each document.

    Each document's pre-tokens are stored in ``gaps`` as delta-encoded indices into that vocabulary.
    """
    words, word_indices = split_and_encode_texts(runs(text_column), _find_word_starts)
    word_pre_tokens = pa.array(
        map(pieces.pre_tokens, words.cast(pa.large_string()).to_pylist()),
        pa.list_(pa.large_binary()),
    )
    pre_tokens, indices = encode_by_frequency(word_pre_tokens.values)
    indices, offsets = flat(
        gather_and_concat(
            word_indices,
            build_ragged_array(
                indices, word_pre_tokens.offsets.to_numpy().astype(np.int64)
            ),
        )
    )

    document_prefixes = np.arange(len(offsets), dtype=np.int64) << 32
    packed_keys, frequencies = np.unique(
        np.repeat(document_prefixes[:-1], np.diff(offsets)) | indices,
        return_counts=True,
    )
    gaps = np.diff(packed_keys.astype(np.int32), prepend=np.int32(0))
    return {
        "pre_tokens": pre_tokens,
        "n_bytes": pc.binary_length(text_column).to_numpy().astype(np.int64),
        "gaps": build_ragged_array(
            gaps, np.searchsorted(packed_keys, document_prefixes)
        ),
        "frequencies": frequencies.astype(np.int32),
    }


def _summed(
    n_bytes: pa.Array, gaps: pa.Array, frequencies: pa.Array, pieces: pa.Array
) -> Iterator[Arrays]:
    gaps, offsets = flat(gaps)
    token_counts = (
        pieces.to_numpy()[np.cumsum(gaps)].astype(np.int64) * frequencies.to_numpy()
    )
    yield {"n_bytes": n_bytes, "n_tokens": sum_segments(token_counts, offsets)}
