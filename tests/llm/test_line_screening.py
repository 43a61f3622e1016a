"""Test that the coarse-variant prefilter has no false negatives and stays cheap for long lines."""

import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import recurrence
from clickloom.llm.lines import EditNeighbourhood, remove_repeated_lines
from tests.llm.corpora import documents, collect_by_doc_id


def hashes_by_line(
    neighbourhood: EditNeighbourhood, lines: list[str]
) -> dict[int, set]:
    line_hashes = defaultdict(set)
    for indices, hashes in neighbourhood.coarse_variants(pa.array(lines, pa.string())):
        for index, hash_value in zip(indices.tolist(), hashes.tolist()):
            line_hashes[index].add(hash_value)
    return line_hashes


@pytest.mark.parametrize(
    "max_edits, min_words", [(0, 1), (1, 0), (1, 1), (1, 5), (2, 3)]
)
def test_all_short_lines_within_edit_distance_share_a_hash(max_edits, min_words):
    neighbourhood = EditNeighbourhood(max_edits, min_words)
    lines = [
        " ".join(words)
        for length in range(1, 8)
        for words in product("ab", repeat=length)
    ]
    hashes = hashes_by_line(neighbourhood, lines)
    for (i, left), (j, right) in combinations(enumerate(map(str.encode, lines)), 2):
        assert hashes[i] & hashes[j] or not neighbourhood.matches(left, right)


@pytest.mark.parametrize("length", [9, 10, 11, 12, 101])
def test_single_edit_at_any_position_preserves_a_shared_hash(length):
    words = [f"w{n}" for n in range(length)]
    edited = [
        [*words[:pos], *inserted, *words[pos + n_deleted :]]
        for pos in range(length + 1)
        for inserted, n_deleted in ((["new"], 0), (["new"], 1), ([], 1))
    ]
    hashes = hashes_by_line(
        EditNeighbourhood(1, 8), [" ".join(line) for line in (words, *edited)]
    )
    assert all(hashes[0] & hashes[index + 1] for index in range(len(edited)))


def test_lines_without_words_have_no_hashes():
    assert not hashes_by_line(EditNeighbourhood(1, 0), ["", " \t"])


def test_unique_lines_shuffle_less_than_one_byte_per_word(spark, monkeypatch):
    payload_sizes = []
    original_map_buckets = recurrence._map_buckets

    def record_payload_size(packets, *args):
        byte_lengths = (
            F.zeroifnull(F.octet_length(name)) for name in packets.columns[1:]
        )
        payload_sizes.append(packets.agg(F.sum(sum(byte_lengths))).first()[0] or 0)
        return original_map_buckets(packets, *args)

    monkeypatch.setattr(recurrence, "_map_buckets", record_payload_size)
    texts = [" ".join(f"w{line}x{word}" for word in range(100)) for line in range(300)]
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "kept_text"
    )
    assert actual == [(text,) for text in texts]
    assert sum(payload_sizes) < 300 * 100
