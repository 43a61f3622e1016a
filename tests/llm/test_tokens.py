"""Tests for token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

import base64
import random
import struct
import sys
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import bpe, jobs
from clickloom.llm.pieces import WINDOW_SIZE, merge_in_windows, pretokenize
from clickloom.llm.token_counts import count_merges, count_tokens
from clickloom.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    bytes_to_token,
    tokenizer_path,
    token_to_bytes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
)

RANKS = jobs.ENCODING_VOCABULARY
JSON = jobs.COUNTING_VOCABULARY


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    entries = map(bytes.split, tokenizer_path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(JSON)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [*"   \n\t\xa0\x85 ae1.'é漢😀", "'s", "'ll", "the", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    long_texts = ["a" * 20_001, "ab" * 9000, " " * 5000, generate_text(rng, 150_000)]
    # Texts longer than a window that contain no valid chunk boundary.
    alphabets = [
        "a",
        "etaoin",
        "漢字かな",
        [part for part in parts if part not in " ."],
    ]
    unsplittable = [
        "".join(rng.choices(alphabet, k=WINDOW_SIZE + 1001)) for alphabet in alphabets
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        *unsplittable,
        f"before {unsplittable[1]} and after",
    ]


def test_byte_mapping_is_reversible_and_printable():
    token = bytes_to_token(bytes(range(256)))
    assert token_to_bytes(token) == bytes(range(256))
    assert token.isprintable() and " " not in token


def test_token_ids_match_tiktoken_and_round_trip(spark, by_ranks, texts):
    path = tokenizer_path(RANKS)
    result = bpe.decode(bpe.encode(documents(spark, texts), path), path)
    expected = [(by_ranks.encode_ordinary(text or ""), text or "") for text in texts]
    assert collect_by_doc_id(result, "token_ids", "decoded_text") == expected


def test_token_ids_and_offsets_match_huggingface_on_unchunked_texts(
    spark, library, texts
):
    library.encode_special_tokens = True
    encoded = bpe.encode(documents(spark, texts), tokenizer_path(JSON))
    rows = collect_by_doc_id(encoded, "token_ids", "token_starts", "token_ends")
    for text, (ids, starts, ends) in zip(texts, rows, strict=True):
        expected = library.encode(text or "", add_special_tokens=False)
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, library
):
    first, *rest = library.encode("😀").ids
    id_lists = [[first, *rest], [first], None, [], [None, -1, 10**6], [50256]]
    ids_df = table(
        spark, list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_doc_id(
        bpe.decode(ids_df, tokenizer_path(JSON)), "decoded_text", "decoded_bytes"
    )
    assert [text for text, _ in decoded] == [
        "😀",
        "�",
        "",
        "",
        "�" * 3,
        "<|endoftext|>",
    ]
    assert decoded[1][1] == "😀".encode()[:3]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic test data containing deliberately invalid UTF-8.
    malformed = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert count_tokens(malformed, tokenizer_path(JSON)).select("n_bytes").first() == (
        5,
    )


def test_token_counts_match_huggingface(spark, library, texts):
    result = count_tokens(documents(spark, texts), tokenizer_path(JSON), limit=50)
    counts = [
        len(library.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    expected = [
        (len((text or "").encode()), n, n > 50) for text, n in zip(texts, counts)
    ]
    assert collect_by_doc_id(result, "n_bytes", "n_tokens", "over_limit") == expected
    assert 50 in counts


def test_token_counts_match_tiktoken(spark, by_ranks, texts):
    result = count_tokens(documents(spark, texts), tokenizer_path(RANKS))
    expected = [(len(by_ranks.encode_ordinary(text or "")),) for text in texts]
    assert collect_by_doc_id(result, "n_tokens") == expected


def test_pretokenize_matches_huggingface_across_unicode(library, texts):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode, 17)]
    for text in [
        *filter(None, texts),
        "".join(f"a{chr(code)}1{chr(code)}!" for code in code_points),
    ]:
        expected = [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
        assert list(pretokenize(text)) == expected


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoin", "=-", "01", "漢字é"])
@pytest.mark.parametrize("window", [1, 7, 100])
def test_windowed_merge_is_exact_and_bounds_input_size(library, alphabet, window):
    input_lengths = []

    def merge(symbols: str) -> list[int]:
        input_lengths.append(len(symbols))
        return [len(token.value) for token in library.model.tokenize(symbols)]

    piece = bytes_to_token(
        "".join(random.Random(window).choices(alphabet, k=5001)).encode()
    )
    actual = merge_in_windows(piece, merge, window, overlap=1)
    assert max(input_lengths) < 300
    assert actual == merge(piece)


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_vocabularies(name):
    with pytest.raises(ValueError):
        Vocabulary.read(tokenizer_path(name))


def test_jobs_tokenize_every_sample_document(spark, sample_dir, by_ranks, library):
    sample_texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    digests = collect_by_doc_id(
        jobs.bpe_round_trip(spark, sample_dir), "ids_sha256", "decoded_sha256"
    )
    for text, digest in zip(sample_texts, digests, strict=True):
        ids = by_ranks.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        assert digest == tuple(sha256(content).hexdigest() for content in contents)
    counts = [(len(encoding),) for encoding in library.encode_batch(sample_texts)]
    assert collect_by_doc_id(jobs.token_counts(spark, sample_dir), "n_tokens") == counts
