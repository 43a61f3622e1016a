"""Jobs that run the corpus operators with production settings on a snapshot directory's tables.

When an operator's output is as large as the corpus, the job reports a digest instead, which is used
to compare runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import bpe, embeddings, lines, mixing, quality, secret_scan, simhash
from clickloom.llm.substrings import remove_repeated_passages
from clickloom.llm.texts import normalise_whitespace
from clickloom.llm.token_counts import count_tokens
from clickloom.llm.vocabulary import tokenizer_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"

# The mix flattens all three marginal distributions towards uniform, with source taking priority.
MIX_DIMENSIONS = ("topic", "lang", "source")
MIX_EXPONENT = 0.7
MIX_TOKEN_SHARE = 0.6


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot's `documents`, `embeddings` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(ENCODING_VOCABULARY)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "chars_covered"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's categories, sampling probability and selection flag."""
    mixed = tempered_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_words", "probability", "selected"
    )


def tempered_mix(docs: DataFrame) -> DataFrame:
    """Flag a sample that reduces the word share of dominant sources, languages and topics."""
    mixer = mixing.Mixer(mixing.with_word_topics(docs), MIX_DIMENSIONS, "n_words")
    targets = {
        name: mixer.tempered_target(name, MIX_EXPONENT) for name in MIX_DIMENSIONS
    }
    return mixer.sample(targets, MIX_TOKEN_SHARE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(normalise_whitespace(F.col("kept_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and representative flag at cosine >= 0.95."""
    return embeddings.link_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 1,024-token context limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_VOCABULARY), limit=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines that differ from an earlier line by at most one word."""
    deduplicated = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long")
    return deduplicated.select(
        "doc_id", "n_lines", n_removed.alias("n_removed"), "kept_text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash over three-word shingles and group documents within Hamming distance 2."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicates(docs, shingle_words=3, radius=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality.apply_quality_rules(docs)
    n_spans = F.size("repeat_spans").cast("long")
    return evaluated.withColumn("n_repeat_spans", n_spans).drop("text", "repeat_spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the three base secret kinds, plus all spans."""
    scanned = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
