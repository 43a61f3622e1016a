"""Tests for the CLI, which runs a single operator with Parquet input and output."""

import pytest
from pyspark.errors import AnalysisException

from clickloom.llm import jobs
from clickloom.llm.__main__ import main
from clickloom.llm.vocabulary import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id


def test_encode_decode_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    input_path, encoded_path, decoded_path = (
        str(tmp_path / name) for name in ("texts", "encoded", "decoded")
    )
    vocab_args = ["--vocabulary", str(tokenizer_path(jobs.ENCODING_VOCABULARY))]
    documents(spark, EDGE_CASE_TEXTS).write.parquet(input_path)
    main(["encode", input_path, encoded_path, *vocab_args])
    main(["decode", encoded_path, decoded_path, *vocab_args])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["secrets", input_path, decoded_path])
    actual = collect_by_doc_id(spark.read.parquet(decoded_path), "decoded_text")
    assert actual == [(text or "",) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "argv, status", [([], 2), (["count", "in", "out"], 2), (["--help"], 0)]
)
def test_invalid_arguments_and_help_exit_immediately(argv, status):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == status
