"""Flat array representations of a batch's texts and words, for vectorised processing."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.hashing import hash_spans

# Ranges of zero-based word indices within a text, end exclusive.
WORD_SPANS_TYPE = "array<struct<start:int,end:int>>"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return F.make_valid_utf8(text_or_empty(column))


def has_word(text: Column) -> Column:
    """Return whether a text contains any non-whitespace character."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class Texts:
    """A column's texts as concatenated UTF-8 bytes (`data`) and their offsets (`bounds`)."""

    def __init__(self, column: pa.Array):
        self.data, self.bounds = arrays.from_binary_array(column)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def continuations(self) -> np.ndarray:
        """The positions of UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to character offsets."""
        return positions - np.searchsorted(self.continuations, positions)

    def lines(self) -> tuple[pa.Array, np.ndarray]:
        """Return all lines, without their line feeds, and each text's offsets into them."""
        split = pc.split_pattern(arrays.to_binary_array(self.data, self.bounds), b"\n")
        return split.flatten(), arrays.lengths_to_offsets(arrays.get_lengths(split))


class Words:
    """The start and end byte positions of all words, and each text's word offsets (`bounds`)."""

    def __init__(self, texts: Texts):
        self._data = texts.data
        self._inside = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[texts.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.bounds)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are only comparable within this batch."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        words = arrays.to_binary_array(self._data[self._inside], offsets)
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_spans(self._data, self.starts, self.ends, seed)

    def runs(self, is_selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each maximal run of selected words in a text."""
        selected = np.flatnonzero(is_selected)
        run_offsets = arrays.find_run_offsets(
            self.owners[selected], selected - np.arange(len(selected))
        )
        return selected[run_offsets[:-1]], selected[run_offsets[1:] - 1] + 1

    def spans(self, run_starts: np.ndarray, run_ends: np.ndarray) -> pa.Array:
        """Convert the output of `runs` to per-text spans of type `WORD_SPANS_TYPE`."""
        text_offsets = self.bounds[self.owners[run_starts]]
        spans = pa.StructArray.from_arrays(
            [run_starts - text_offsets, run_ends - text_offsets], ["start", "end"]
        )
        return arrays.to_list_array(spans, np.searchsorted(run_starts, self.bounds))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each followed by a single space."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data = np.full(offsets[-1], 0x20, np.uint8)
        data[is_word_byte] = self._data[self._inside]
        return data, offsets
