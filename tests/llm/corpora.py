"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.workers import arrow_schema

DOCUMENT_SCHEMA = "doc_id long, text string"
FULL_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  WORDS ",
    "\t tabs\x0band\x0cfeeds\r\nand\x1cseparators\x85that\xa0are no spaces \n",
    "It's they're 'll 12 345.6 ?! ... é è  à\xa0 b 　 c",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ 漢字かな 👩‍👩‍👧 é � \x00 \U0010ffff",
    "before<|endoftext|>after  <|endoftext|> \n<|endoftext|><|endoftext|>'s",
    "# a | b | c <d> $5 & 10% *e*\n# a | b | c <d> $5 & 10% *e*\n \n \n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"wö{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, spread over several partitions."""
    pa_schema = arrow_schema(schema)
    pa_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(pa_table, schema).repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list[tuple]:
    return [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]
