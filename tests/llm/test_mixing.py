"""Tests for raking and sampling, checked against the target marginals."""

import random

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.mixing import Mixer, with_word_topics
from clickloom.llm.raking import Target, rake
from tests.llm.corpora import documents, collect_by_doc_id, table

LABELLED_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])
EQUAL_WEIGHTS = np.array([0.5, 0.5])


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "code", "news", None], [10, 3, 2, 2, 1])[
            0
        ]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        n_tokens = rng.choice(
            [None, -5, 0, *range(100, 900 if source == "books" else 200, 10)]
        )
        rows.append((doc_id, None, source, lang, rng.randrange(3), n_tokens))
    return table(spark, rows, LABELLED_SCHEMA)


def rake_token_counts(tokens, weights, total, categories=(ROWS, COLUMNS)):
    factors = rake(
        tokens, np.full(len(tokens), total / tokens.sum()), categories, weights, total
    )
    return tokens * np.minimum(factors, 1)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([4000, 1000, 1000, 1000])
    fitted = rake_token_counts(tokens, [EQUAL_WEIGHTS, EQUAL_WEIGHTS], 600)
    assert fitted == pytest.approx([200, 100, 100, 200])


def test_saturated_cell_shortfall_is_redistributed():
    tokens = np.array([9000, 9000, 10, 90])
    fitted = rake_token_counts(tokens, [np.array([0.9, 0.1])] * 2, 900)
    assert fitted == pytest.approx([800, 10, 10, 80])


def test_category_with_too_few_tokens_is_fully_sampled():
    tokens = np.array([1000, 1000, 10, 20])
    fitted = rake_token_counts(tokens, [EQUAL_WEIGHTS, EQUAL_WEIGHTS], 400)
    assert fitted == pytest.approx([190, 180, 10, 20])


def test_later_target_takes_precedence_on_conflict():
    tokens = np.array([1000, 0, 0, 1000])
    fitted = rake_token_counts(tokens, [EQUAL_WEIGHTS, np.array([0.9, 0.1])], 100)
    assert fitted == pytest.approx([90, 0, 0, 10])


def test_sample_matches_target_shares(labelled):
    targets = {
        "source": Target(
            {"web": 3, "books": 4, None: 1, "code": 0, "absent": 5}, others=2
        ),
        "lang": Target({"en": 1, "de": 1}),
        "topic": Target({0: 2, 1: 1, 2: 1}),
    }
    expected_shares = {
        "source": {"web": 0.3, "books": 0.4, "null": 0.1, "code": 0, "news": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.25, 2: 0.25},
    }
    mixed = Mixer(labelled).sample(targets, 0.2).fillna("null").toArrow().to_pandas()
    weights = mixed.n_tokens.fillna(0).clip(lower=0)
    weights /= 0.2 * weights.sum()
    for name, expected in expected_shares.items():
        for inclusion, tolerance in ((mixed.probability, 1e-6), (mixed.selected, 0.02)):
            actual = (weights * inclusion).groupby(mixed[name]).sum().to_dict()
            assert actual == pytest.approx(expected, abs=tolerance)


def test_sample_depends_on_seed_but_not_partitioning(labelled):
    def collect_selection(docs, seed):
        sample = Mixer(docs).sample({"lang": Target({"en": 1, "de": 1})}, 0.3, seed)
        return collect_by_doc_id(sample, "selected")

    assert (
        collect_selection(labelled.repartition(7), 1)
        == collect_selection(labelled, 1)
        != collect_selection(labelled, 2)
    )


def test_long_tail_values_get_their_own_share(spark):
    sizes = {"a": 400, "b": 100, None: 36, "c": 36, "d": 4, "e": 0}
    mixer = Mixer(
        table(spark, list(sizes.items()), "source string, n_tokens long"), ["source"]
    )
    target = mixer.tempered_target("source", 0.5, named=2)
    assert target.weights == {"a": 20, "b": 10}
    mixed = mixer.sample({"source": target}, 130 / 576, identity=["source"]).collect()
    actual = {row.source: row.n_tokens * row.probability for row in mixed}
    assert actual == pytest.approx(
        {"a": 60, "b": 30, None: 18, "c": 18, "d": 4, "e": 0}
    )


def test_values_with_invalid_or_missing_weights_are_not_sampled(spark):
    docs = table(
        spark, [(source, 100) for source in "abcdefg"], "source string, n_tokens long"
    )
    weights = zip("abcdef", [1.0, 3.0, -1.0, None, float("nan"), float("inf")])
    target = Target({}, table(spark, list(weights), "value string, weight double"))
    mixed = Mixer(docs, ["source"]).sample(
        {"source": target}, 80 / 700, identity=["source"]
    )
    probabilities = [row.probability for row in sorted(mixed.collect())]
    assert probabilities == pytest.approx([0.2, 0.6, 0, 0, 0, 0, 0])


def test_high_cardinality_sources_match_in_memory_raking(spark):
    rng = np.random.default_rng(1)
    sources, langs = np.divmod(np.arange(3000 * 5), 5)
    sizes = 1e7 / (sources + 1) / (langs + 1) * rng.lognormal(0, 0.5, len(sources))
    tokens = sizes.astype(np.int64)
    rows = list(
        zip(range(len(tokens)), sources.tolist(), langs.tolist(), tokens.tolist())
    )
    docs = table(spark, rows, "doc_id long, source int, lang int, n_tokens long")

    mixer = Mixer(docs, ["lang", "source"])
    targets = {
        name: mixer.tempered_target(name, 0.7, named=3) for name in ("lang", "source")
    }
    actual = tokens * np.ravel(
        collect_by_doc_id(mixer.sample(targets, 0.4, 0, ["doc_id"]), "probability")
    )
    weights = [np.bincount(values, tokens) ** 0.7 for values in (langs, sources)]
    expected = rake_token_counts(tokens, weights, 0.4 * tokens.sum(), [langs, sources])
    assert (expected == tokens).any() and np.abs(
        actual - expected
    ).sum() < 1e-3 * expected.sum()
    assert np.bincount(sources, actual) == pytest.approx(
        np.bincount(sources, expected), rel=0.01
    )


@pytest.mark.parametrize(
    "weight, token_share", [(-1, 0.5), (float("nan"), 0.5), (1, 1.5)]
)
def test_rejects_invalid_settings(labelled, weight, token_share):
    with pytest.raises(ValueError):
        Mixer(labelled).sample({"lang": Target({"en": weight})}, token_share)


def test_related_texts_share_a_topic(spark):
    texts = ["rivers and rivers of water", "on rivers", "a b c", None]
    actual = collect_by_doc_id(
        with_word_topics(documents(spark, texts), 100), "n_words", "topic"
    )
    topic = actual[0][1]
    assert actual == [(5, topic), (2, topic), (3, None), (0, None)] and topic in range(
        100
    )


def test_job_flattens_all_three_marginals(spark, sample_dir):
    mixed = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    expected_words = mixed.n_words * mixed.probability
    assert expected_words.sum() == pytest.approx(
        jobs.MIX_TOKEN_SHARE * mixed.n_words.sum()
    )
    for name in jobs.MIX_DIMENSIONS:
        target = mixed.n_words.groupby(mixed[name]).sum() ** jobs.MIX_EXPONENT
        actual = expected_words.groupby(mixed[name]).sum()
        assert list(actual / actual.sum()) == pytest.approx(
            list(target / target.sum()), rel=0.01
        )
