"""Byte-level BPE encoding with the tokenizers library, and decoding back to bytes and text."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from clickloom.llm import arrays, workers
from clickloom.llm.pieces import WINDOW_SIZE, merge_in_windows, pretokenize
from clickloom.llm.texts import Texts, valid_utf8_or_empty
from clickloom.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    split_into_chunks,
    token_to_bytes,
)

_ENCODED_SCHEMA = "token_ids array<int>, packed_ids binary, n_tokens long"
_ENCODED_WITH_OFFSETS_SCHEMA = (
    f"{_ENCODED_SCHEMA}, token_starts array<int>, token_ends array<int>"
)
_DECODED_SCHEMA = "decoded_bytes binary"
_BATCH_BYTES = 4 * workers.MEGABYTE
_UNKNOWN_TOKEN_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# The tokenizers library uses a few hundred bytes of memory per byte of input.
_BYTES_PER_CALL = 1 << 13


def encode(
    docs: DataFrame,
    vocabulary_path: str | Path,
    text_column: str = "text",
    offsets: bool = True,
) -> DataFrame:
    """Tokenize each text, adding `token_ids`, `packed_ids` and `n_tokens` columns.

    `packed_ids` holds the ids as little-endian 32-bit integers, the training shard format. With
    `offsets`, `token_starts` and `token_ends` give each token's character span, end exclusive; a
    character split across tokens is in all of their spans. No special tokens are added, and any in
    the input are encoded as ordinary text. Null or empty text yields no tokens, nothing is
    truncated, and every row is encoded independently, including duplicates.
    """
    encode_fn = partial(_encode, Vocabulary.read(vocabulary_path), offsets)
    schema = _ENCODED_WITH_OFFSETS_SCHEMA if offsets else _ENCODED_SCHEMA
    return workers.add_columns(
        docs, schema, encode_fn, [valid_utf8_or_empty(text_column)], _BATCH_BYTES
    )


def decode(
    docs: DataFrame, vocabulary_path: str | Path, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, adding `decoded_bytes` and `decoded_text` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character keeps its raw bytes and appears as U+FFFD in the text. Null or unknown
    ids decode to U+FFFD, and a null list decodes to empty output.
    """
    decode_fn = partial(_decode, Vocabulary.read(vocabulary_path))
    decoded = workers.add_columns(docs, _DECODED_SCHEMA, decode_fn, [F.col(ids_column)])
    return decoded.withColumn("decoded_text", valid_utf8_or_empty("decoded_bytes"))


def round_trip(
    docs: DataFrame,
    vocabulary_path: str | Path,
    text_column: str = "text",
    offsets: bool = True,
) -> DataFrame:
    """Add the `encode` and `decode` columns using a single Python process per task."""
    round_trip_fn = partial(_round_trip, Vocabulary.read(vocabulary_path), offsets)
    schema = f"{_ENCODED_WITH_OFFSETS_SCHEMA if offsets else _ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
    result = workers.add_columns(
        docs, schema, round_trip_fn, [valid_utf8_or_empty(text_column)], _BATCH_BYTES
    )
    return result.withColumn("decoded_text", valid_utf8_or_empty("decoded_bytes"))


def _round_trip(
    vocabulary: Vocabulary, offsets: bool, text: pa.Array
) -> workers.Columns:
    token_ids, *other_columns = _encode(vocabulary, offsets, text)
    return token_ids, *other_columns, *_decode(vocabulary, token_ids)


def _encode(vocabulary: Vocabulary, offsets: bool, text: pa.Array) -> workers.Columns:
    texts = Texts(text)
    chunks = split_into_chunks(texts)
    token_sizes = arrays.get_lengths(_load_token_bytes(vocabulary))
    ids_by_chunk = _encode_chunks(
        _load_tokenizer(vocabulary), token_sizes, chunks.distinct
    )
    ordered_ids = ids_by_chunk.take(chunks.numbers)
    ids = ordered_ids.values.to_numpy()
    bounds = ordered_ids.offsets.to_numpy()[chunks.bounds]
    spans = _get_character_spans(texts, token_sizes[ids], bounds) if offsets else ()
    packed_ids = arrays.to_binary_array(ids.astype("<i4", copy=False), bounds)
    span_columns = [arrays.to_list_array(positions, bounds) for positions in spans]
    return arrays.to_list_array(ids, bounds), packed_ids, np.diff(bounds), *span_columns


def _encode_chunks(
    tokenizer: Tokenizer, token_sizes: np.ndarray, chunks: list[str]
) -> pa.Array:
    """Return token ids per chunk. Tokens cover every byte, so sizes determine chunk boundaries."""
    chunk_sizes = arrays.get_lengths(pa.array(chunks, pa.large_string()))
    batches = arrays.batch_slices(chunk_sizes, _BYTES_PER_CALL)
    encoded_batches = (_encode_batch(tokenizer, chunks[batch]) for batch in batches)
    ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
    bounds = np.searchsorted(
        arrays.lengths_to_offsets(token_sizes[ids]),
        arrays.lengths_to_offsets(chunk_sizes),
    )
    return arrays.to_list_array(ids, bounds)


def _encode_batch(tokenizer: Tokenizer, chunks: list[str]) -> Iterable[int]:
    """Encode a batch of chunks to token ids. Only the last chunk may exceed `WINDOW_SIZE`."""
    long_chunk = chunks.pop() if len(chunks[-1]) > WINDOW_SIZE else ""
    (encoding,) = tokenizer.encode_batch_fast(
        [chunks], is_pretokenized=True, add_special_tokens=False
    )
    return (
        chain(encoding.ids, _encode_long_chunk(tokenizer.model, long_chunk))
        if long_chunk
        else encoding.ids
    )


def _encode_long_chunk(model: models.Model, chunk: str) -> Iterator[int]:
    def get_token_lengths(symbols: str) -> list[int]:
        return [len(token.value) for token in model.tokenize(symbols)]

    for piece in pretokenize(chunk):
        for start, end in pairwise(
            accumulate(merge_in_windows(piece, get_token_lengths), initial=0)
        ):
            yield model.token_to_id(piece[start:end])


def _get_character_spans(
    texts: Texts, token_sizes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end character offsets within its text."""
    char_counts = np.zeros(len(texts.data) + 1, np.int32)
    np.cumsum(texts.data & 0xC0 != 0x80, dtype=np.int32, out=char_counts[1:])
    text_starts = np.repeat(char_counts[texts.bounds[:-1]], np.diff(bounds))
    byte_ends = np.cumsum(token_sizes, dtype=np.int32)
    return (
        char_counts[byte_ends - token_sizes + 1] - 1 - text_starts,
        char_counts[byte_ends] - text_starts,
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> workers.Columns:
    token_bytes = _load_token_bytes(vocabulary)
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    data, token_bounds = arrays.from_binary_array(tokens)
    return [
        arrays.to_binary_array(
            data, token_bounds[arrays.lengths_to_offsets(arrays.get_lengths(id_lists))]
        )
    ]


@lru_cache(maxsize=1)
def _load_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    ignore_merges = vocabulary.takes_whole_pieces
    model = models.BPE(
        vocabulary.ids(), vocabulary.merges(), ignore_merges=ignore_merges
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@lru_cache(maxsize=1)
def _load_token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final entry for unknown ids."""
    bytes_by_id = {
        token_id: token_to_bytes(token) for token, token_id in vocabulary.ids().items()
    }
    bytes_by_id |= {
        token_id: text.encode() for text, token_id in vocabulary.special_ids().items()
    }
    tokens = [
        bytes_by_id.get(i, _UNKNOWN_TOKEN_BYTES) for i in range(max(bytes_by_id) + 2)
    ]
    return pa.array(tokens, pa.large_binary())
