"""Helpers for keying input rows and joining results back without column name collisions."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    struct_column = unique_column_name(df, "result")
    struct_df = df.withColumn(struct_column, struct)
    field_names = struct_df.schema[struct_column].dataType.names
    return struct_df.withColumns(
        {name: F.col(struct_column)[name] for name in field_names}
    ).drop(struct_column)


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for results that will be joined with the texts.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return results.hint("shuffle_hash")


def ensure_deterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Ensure that a retried task reads its rows in the same order.

    File scans are already deterministic. Shuffle blocks arrive in any order, so they need a sort.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(key) if re.search(r"\bExchange\b", plan) else df


class KeyedDocuments:
    """Documents with a join `key` of type long, shared only by rows with the same id and text.

    The key is the integer id itself, which compresses well. It falls back to a hash of id and text
    only for null or duplicate ids.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        self.key = unique_column_name(docs, "document_key")
        doc_id = F.col(id_column).cast("long")
        id_counts = docs.groupBy(doc_id.alias(self.key)).count()
        duplicate_ids = materialize(
            id_counts.filter(F.col("count") > 1).select(self.key)
        )
        unique_id = F.when(F.col(self.key).isNull(), doc_id)
        self.rows = docs.join(
            duplicate_ids, doc_id == F.col(self.key), "left"
        ).withColumn(
            self.key,
            F.coalesce(
                unique_id, F.xxhash64(doc_id, F.col(text_column).cast("string"))
            ),
        )

    def attach(self, results: DataFrame) -> tuple[DataFrame, str]:
        """Left join `results` on `row` as a struct; return the DataFrame and the struct's name."""
        struct_column = unique_column_name(self.rows, "attached")
        struct_df = results.select(
            F.col("row").alias(self.key), F.struct("*").alias(struct_column)
        )
        return (
            self.rows.join(hint_shuffle_hash(struct_df), self.key, "left").drop(
                self.key
            ),
            struct_column,
        )
