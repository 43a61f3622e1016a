"""Tests for the corpus pipeline: per stage on synthetic data and end to end on the sample."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickloom.scratch import materialize
from tests.llm.corpora import (
    FULL_DOCUMENT_SCHEMA,
    collect_by_doc_id,
    generate_text,
    table,
)


def test_each_stage_removes_expected_content(spark):
    rng = random.Random(1)
    clean_texts = [
        f"{generate_text(rng, 40)}\n{generate_text(rng, 40)}" for _ in range(100)
    ]
    footer = generate_text(rng, 12)
    unique_text = generate_text(rng, 30)
    clean_texts[0] += f"\n{footer}"
    texts = [
        *clean_texts,
        f"{unique_text}\n{footer} again",
        clean_texts[2].replace("w", "W"),
    ]
    texts += [clean_texts[1], "spam " * 50, None]
    rows = [
        (n, text, "en", f"site{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    docs = table(spark, rows, FULL_DOCUMENT_SCHEMA).withColumn("kept", F.lit(False))

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, "")))
    *cleaned, encoded = results
    assert all(result.schema.toDDL() == cleaned[0].schema.toDDL() for result in cleaned)
    assert tuple(cleaned[0].columns) == corpus_pipeline.DOCUMENT_COLUMNS

    filtered, line_deduped, near_deduped, mixed = (
        sorted(map(tuple, result.collect())) for result in cleaned
    )
    assert filtered == rows[:103]
    assert line_deduped == [
        *rows[:100],
        (100, unique_text, "en", "site1", len(unique_text)),
        rows[101],
    ]
    assert near_deduped == line_deduped[:101]
    assert set(mixed) < set(near_deduped) and 40 < len(mixed) < 80
    assert collect_by_doc_id(encoded, "doc_id", "round_trip") == [
        (row[0], True) for row in mixed
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_all_null_rows(spark, name, stage):
    result = stage(
        spark, table(spark, [(None,) * 5] * 2, FULL_DOCUMENT_SCHEMA), ""
    ).collect()
    expected = {"line_dedup": 2, "simhash_near_dedup": 1, "bpe_encoding": 2}
    assert len(result) == expected.get(name, 0)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_long_and_duplicate_texts_and_column_collisions(
    spark, name, stage
):
    rng = random.Random(2)
    texts = [
        "",
        generate_text(rng, 120_000),
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    colliding_columns = "kept kept_text removed_lines fingerprint topic selected n_tokens round_trip".split()
    docs = table(spark, rows * 2, FULL_DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, F.lit("?"))
    )
    result = stage(spark, docs, "")
    if name == "bpe_encoding":
        assert collect_by_doc_id(result, "round_trip") == [(True,)] * 2 * len(rows)
        return
    actual = Counter(map(tuple, result.collect()))
    expected = {
        "quality_rules": rows[1:] * 2,
        "line_dedup": rows * 2,
        "simhash_near_dedup": rows,
        "source_mixing": [row for row in rows if row in actual] * 2,
    }
    assert actual and actual == Counter(expected[name])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], FULL_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_runs_end_to_end_on_sample(spark, sample_dir):
    encoded = corpus_pipeline.run(spark, sample_dir).collect()
    assert 400 < len({row.doc_id for row in encoded}) == len(encoded) < 600
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )
