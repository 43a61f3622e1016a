"""BPE token counting without token ids: a piece's count is its byte length minus its merges."""

import re
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.pieces import WINDOW_SIZE, merge_in_windows, pretokenize
from clickloom.llm.texts import Texts, valid_utf8_or_empty
from clickloom.llm.vocabulary import Vocabulary, split_into_chunks, bytes_to_token

# Each worker caches the token counts of this many short chunks. Longer chunks rarely repeat.
_CACHE_SIZE = 1 << 19
_MAX_CACHED_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | Path,
    limit: int = 1024,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (whether `n_tokens` exceeds `limit`) per text.

    Special tokens in the text count as one token each, and none are added. Null or empty texts have
    no tokens. Texts are never truncated; each row is counted independently, including duplicates.
    """
    batch_fn = partial(_count, Vocabulary.read(vocabulary_path))
    schema = "n_bytes long, n_tokens long"
    inputs = [valid_utf8_or_empty(text_column)]
    counted = workers.add_columns(docs, schema, batch_fn, inputs, 4 * workers.MEGABYTE)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_merges(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a piece, always merging the lowest-ranked pair first."""
    if len(piece) <= WINDOW_SIZE:
        return _apply_merges([*piece, None], ranks)
    return len(piece) - len(merge_in_windows(piece, partial(_merged_lengths, ranks)))


def _merged_lengths(ranks: dict[tuple[str, str], int], piece: str) -> list[int]:
    symbols = [*piece, None]
    _apply_merges(symbols, ranks)
    return [len(symbol) for symbol in symbols if symbol]


def _apply_merges(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Merge a None-terminated list of symbols in place and return the number of merges.

    Symbols form a doubly linked list and candidate pairs are kept in a min-heap, with ties broken
    leftmost first, so n symbols take O(n log n). Pairs invalidated by an earlier merge are skipped.
    """
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols) - 1))
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in initial_ranks if rank is not None]
    heapify(heap)

    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges())}
        self._whole_pieces = set(
            vocabulary.ids() if vocabulary.takes_whole_pieces else ()
        )
        special_tokens = sorted(vocabulary.special_ids(), key=len, reverse=True)
        self._between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._remembered = lru_cache(_CACHE_SIZE)(self._count_chunk)

    def count(self, chunk: str) -> int:
        is_cacheable = len(chunk) <= _MAX_CACHED_LENGTH
        return self._remembered(chunk) if is_cacheable else self._count_chunk(chunk)

    def _count_chunk(self, chunk: str) -> int:
        if chunk.removeprefix(" ").isalpha():
            return self._count_piece(bytes_to_token(chunk.encode()))
        segments = self._between_specials(chunk)
        pieces = (piece for segment in segments for piece in pretokenize(segment))
        return len(segments) - 1 + sum(map(self._count_piece, pieces))

    def _count_piece(self, piece: str) -> int:
        return (
            1
            if piece in self._whole_pieces
            else len(piece) - count_merges(piece, self._ranks)
        )


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> _TokenCounter:
    return _TokenCounter(vocabulary)


def _count(vocabulary: Vocabulary, text: pa.Array) -> workers.Columns:
    texts = Texts(text)
    chunks = split_into_chunks(texts)
    counts = np.fromiter(
        map(_get_token_counter(vocabulary).count, chunks.distinct), np.int64
    )
    return np.diff(texts.bounds), arrays.reduce_segments(
        np.add, counts[chunks.numbers], chunks.bounds
    )
