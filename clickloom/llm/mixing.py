"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

Tokens are summed per combination of categories. Iterative proportional fitting then scales the
sampling probabilities of that table, one dimension at a time, until all marginals match.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import workers
from clickloom.llm.raking import Target, fit_probabilities
from clickloom.llm.rows import unique_column_name
from clickloom.llm.texts import Texts, Words, text_or_empty
from clickloom.scratch import materialize

# Shorter words are mostly function words, which indicate the language rather than the topic.
_MIN_CONTENT_WORD_BYTES = 5


class Mixer:
    """Document sampler that aggregates tokens by `dimensions` once, for reuse across mixes.

    Null and negative token counts are treated as zero. A null dimension value is its own category.
    """

    def __init__(
        self,
        docs: DataFrame,
        dimensions: Sequence[str] = ("source", "lang", "topic"),
        tokens_column: str = "n_tokens",
    ):
        self._docs = docs
        self._combination = F.struct(*dimensions)
        total_column = unique_column_name(docs, "tokens")
        token_sum = F.sum(
            F.greatest(F.col(tokens_column).cast("long"), F.lit(0))
        ).alias(total_column)
        totals = (
            docs.groupBy(*dimensions)
            .agg(token_sum)
            .select(self._combination, total_column)
        )
        self._totals = materialize(totals.toDF("combination", "tokens"))

    def tempered_target(
        self, dimension: str, exponent: float, named: int = 64
    ) -> Target:
        """Build a target with weights tokens ** `exponent`: 1 is proportional, and 0 is uniform.

        Every value gets its own weight, regardless of cardinality. The `named` largest are fitted
        in memory and the rest in Spark, which affects the runtime of a fit but not its result.
        """
        by_value = self._totals.groupBy(F.col("combination")[dimension].alias("value"))
        token_counts = by_value.agg(F.sum("tokens").alias("size")).filter(
            F.col("size") > 0
        )
        weights = token_counts.withColumn("weight", F.pow("size", F.lit(exponent)))
        top_rows = weights.orderBy(F.desc("size"), "value").limit(named + 1).collect()
        named_weights = {row.value: row.weight for row in top_rows[:named]}
        return (
            Target(named_weights, weights)
            if len(top_rows) > named
            else Target(named_weights)
        )

    def sample(
        self,
        targets: Mapping[str, Target],
        token_share: float,
        seed: int = 0,
        identity: Sequence[str] = ("doc_id", "text"),
    ) -> DataFrame:
        """Add each document's calibrated sampling `probability` and a `selected` flag.

        In expectation, the selected documents contain `token_share` of all tokens, in the target
        proportions. Sampling is without replacement: a category with too few tokens is selected in
        full and the others make up the shortfall. If targets still conflict, the later one takes
        precedence, and listed values take precedence over named ones. Documents without tokens get
        the probability of their categories, and empty input gives empty output.

        Selection uses a hash of `seed` and the `identity` columns, which may be null, so it is
        deterministic across runs and partitionings. Duplicate rows each count towards the totals
        and are selected together.
        """
        if not 0 <= token_share <= 1:
            raise ValueError(f"the token share must be from 0 to 1, not {token_share}")
        join_key = unique_column_name(self._docs, "combination")
        prob_column = unique_column_name(self._docs, "fitted")
        probabilities = fit_probabilities(self._totals, targets, token_share).toDF(
            join_key, prob_column
        )

        hash_inputs = [F.col(name).cast("string") for name in identity]
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *hash_inputs), 11) / 2**53
        )
        output_columns = {
            "probability": F.col(prob_column),
            "selected": uniform_draw < F.col(prob_column),
        }
        # Spark broadcasts the materialized table only if it is small, and otherwise splits skewed keys.
        joined = self._docs.join(
            probabilities, self._combination == F.col(join_key), "left"
        )
        return joined.withColumns(output_columns).drop(join_key, prob_column)


def with_word_topics(
    docs: DataFrame, n_topics: int = 8, text_column: str = "text"
) -> DataFrame:
    """Add `n_words` and a heuristic `topic`, for a corpus without token counts or labels.

    Words are hashed into `n_topics` buckets, and each text is assigned the bucket with most of its
    longer words. Ties go to the lowest bucket. Null texts and texts without such words get a null
    topic.
    """
    assign_topics = partial(_assign_word_topics, n_topics)
    return workers.add_columns(
        docs, "n_words long, topic int", assign_topics, [text_or_empty(text_column)]
    )


def _assign_word_topics(n_topics: int, text: pa.Array) -> workers.Columns:
    words = Words(Texts(text))
    is_content = words.ends - words.starts >= _MIN_CONTENT_WORD_BYTES
    topic_ids = (words.hashes()[is_content] % n_topics).astype(np.int64)
    flat_indices = words.owners[is_content] * n_topics + topic_ids
    topic_counts = np.bincount(flat_indices, minlength=len(text) * n_topics).reshape(
        -1, n_topics
    )
    return words.counts, pa.array(
        topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1)
    )
