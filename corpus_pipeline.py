"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py SNAPSHOT_FOLDER OUTPUT_FOLDER

Every stage takes (spark, docs, data_dir). All but the last return the retained rows with the
columns doc_id, text, lang, source and n_chars; other columns are dropped. Null text is treated as
empty, other nulls pass through, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import bpe, jobs
from clickloom.llm.lines import remove_repeated_lines
from clickloom.llm.quality import apply_quality_rules
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.texts import has_word, text_or_empty
from clickloom.llm.vocabulary import tokenizer_path
from clickloom.scratch import IterationCheckpoint
from clickloom.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive. Duplicate rows get the same result."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents this leaves with no words.

    Documents with no lines removed are unchanged. Rows with equal id and text get the same result.
    """
    is_unchanged = F.size("removed_lines") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    deduped_df = remove_repeated_lines(docs).filter(
        is_unchanged | has_word(F.col("kept_text"))
    )
    return deduped_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def simhash_near_dedup(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the lowest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to rebalance sources, languages and topics. Duplicate rows share one random draw."""
    return jobs.tempered_mix(docs).filter("selected").select(*DOCUMENT_COLUMNS)


def bpe_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether they decode to the original text."""
    decoded_df = bpe.round_trip(
        docs, tokenizer_path(jobs.ENCODING_VOCABULARY), offsets=False
    )
    round_trip = (F.col("decoded_text") == text_or_empty("text")).alias("round_trip")
    return decoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", round_trip
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, checkpointing each result to the shared folder."""
    docs = jobs.read_table(spark, data_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = IterationCheckpoint(stage(spark, docs, data_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline and write its result as Parquet, to a folder that must not exist yet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("snapshot", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session("corpus_pipeline", settings={"spark.ui.enabled": "false"})
    run(spark, args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
