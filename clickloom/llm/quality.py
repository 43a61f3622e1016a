"""Quality rules that reject short and repetitive documents, using a suffix array to find repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.suffixes import longest_repeat_lengths
from clickloom.llm.texts import WORD_SPANS_TYPE, Texts, Words, text_or_empty

# Characters that indicate markup or code rather than prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"repeat_chars long, longest_repeat long, repeat_spans {WORD_SPANS_TYPE}"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length and repetition.

    A repeat is a sequence of at least `repeat_words` words that occurs more than once in a text.
    The base rules require `min_words` words and allow repeats to cover `max_repeat_percent` of the
    words. In addition, repeats may cover at most `max_repeat_char_percent` of word characters, and
    none may exceed `max_longest_repeat` words. All thresholds are inclusive.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_repeat_char_percent: int = 30
    max_longest_repeat: int = 250


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics computed over each full text, and the `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (non-blank lines equal to an earlier one), `n_repeat_words` and `repeat_chars` (words in any
    occurrence of a repeat, overlapping or not, and their characters) and `longest_repeat` in words.
    `repeat_spans` is the union of all occurrences, as half-open ranges of word indices.

    A null or empty text scores zero on every metric and fails the length rule. Rows are evaluated
    independently, so duplicate rows get the same result.
    """
    compute_metrics = partial(_compute_metrics, rules.repeat_words)
    with_metrics = workers.add_columns(
        docs, _METRICS_SCHEMA, compute_metrics, [text_or_empty(text_column)]
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_longest_repeat) | (
        100 * F.col("repeat_chars")
        > rules.max_repeat_char_percent * F.col("word_chars")
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def _compute_metrics(min_repeat_words: int, text: pa.Array) -> workers.Columns:
    texts = Texts(text)
    words = Words(texts)
    word_chars = texts.characters_before(words.ends) - texts.characters_before(
        words.starts
    )
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])

    # Word codes are prefixed by text index, so one suffix array per batch finds no cross-text repeats.
    repeat_lengths = longest_repeat_lengths(words.owners << 32 | words.codes())
    repeat_lengths[repeat_lengths < min_repeat_words] = 0
    starts = np.flatnonzero(repeat_lengths)
    in_repeat = arrays.ranges_to_mask(
        len(words), starts, starts + repeat_lengths[starts]
    )
    return (
        words.counts,
        arrays.reduce_segments(np.add, word_chars, words.bounds),
        arrays.count_per_segment(np.flatnonzero(is_symbol), texts.bounds),
        _count_repeated_lines(texts),
        arrays.reduce_segments(np.add, in_repeat, words.bounds),
        arrays.reduce_segments(np.add, word_chars * in_repeat, words.bounds),
        arrays.reduce_segments(np.maximum, repeat_lengths, words.bounds),
        words.spans(*words.runs(in_repeat)),
    )


def _count_repeated_lines(texts: Texts) -> list[int]:
    raw_texts = arrays.to_binary_array(texts.data, texts.bounds).to_pylist()
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]
