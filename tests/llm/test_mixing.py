"""Test token budgets against hand-computed values, and sampled prefixes against a reference sort of each leaf."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.mixing import MixLevel, MixConfig, leaf_budgets, mix_documents

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string"
)
LEVELS = (
    MixLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 2}),
    MixLevel("source"),
)

# Tokens available per leaf in one epoch.
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 50,
    ("web", "en", "b"): 1000,
    ("web", "de", "a"): 1000,
    ("books", "en", "c"): 100,
    ("books", None, None): 300,
    ("spam", "en", "d"): 1000,
}


@pytest.fixture
def tree(spark):
    leaves = [
        path for path, tokens in AVAILABLE_TOKENS.items() for _ in range(tokens // 10)
    ]
    return spark.createDataFrame(
        [(doc_id, "w " * 10, *path) for doc_id, path in enumerate(leaves)],
        DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize(
    "tokens, epochs, expected",
    [
        pytest.param(120, 1, [30, 30, 30, 20, 10, 0], id="by weight alone"),
        pytest.param(
            480,
            1,
            [50, 190, 120, 80, 40, 0],
            id="a source's shortage stays in its language",
        ),
        pytest.param(
            1200,
            1,
            [50, 550, 300, 100, 200, 0],
            id="a language's shortage stays in its domain",
        ),
        pytest.param(
            1900,
            1,
            [50, 950, 500, 100, 300, 0],
            id="a domain's shortage goes to the others",
        ),
        pytest.param(
            1200, 2, [100, 500, 300, 200, 100, 0], id="epochs raise the supply"
        ),
        pytest.param(9999, 1, [50, 1000, 1000, 100, 300, 0], id="more than there is"),
        pytest.param(0, 1, [0, 0, 0, 0, 0, 0], id="nothing"),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    tree, tokens, epochs, expected
):
    budgets = leaf_budgets(tree, MixConfig(LEVELS, tokens, max_epochs=epochs)).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_each_leaf_fills_token_budget_in_seeded_epoch_order(either_session):
    sources = ["hot"] * 17 + ["scarce", "scarce", None]
    rows = [
        (doc_id, "w " * (doc_id % 23), "web", "en", sources[doc_id % 20])
        for doc_id in range(2000)
    ]
    docs = either_session.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = MixConfig(LEVELS, 12_345, max_epochs=3, seed=7)
    sort_keys = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(7), F.lit(n), F.xxhash64("doc_id", "text")), 1
        )
        for n in range(3)
    )
    hashed_docs = docs.withColumn("turns", F.array(*sort_keys)).collect()

    expected = []
    for leaf in leaf_budgets(docs, config).collect():
        leaf_docs = [
            doc for doc in hashed_docs if doc.source == leaf.path[2] and doc.text
        ]
        remaining_budget = leaf.budget
        for epoch, _, doc in sorted(
            (epoch, doc.turns[epoch], doc) for doc in leaf_docs for epoch in range(3)
        ):
            if remaining_budget > 0:
                expected.append(
                    (
                        doc.doc_id,
                        epoch,
                        doc.doc_id % 23,
                        min(remaining_budget, doc.doc_id % 23),
                    )
                )
                remaining_budget -= doc.doc_id % 23

    actual = (
        mix_documents(docs.repartition(5), config)
        .select("doc_id", "epoch", "n_tokens", "tokens_taken")
        .collect()
    )
    assert sorted(actual) == sorted(expected)
    assert sum(row.tokens_taken for row in actual) == 12_345
    assert {row.epoch for row in actual} == {0, 1, 2}


def test_seed_changes_sample_and_larger_budget_yields_superset(tree):
    def sample_doc_ids(**kwargs):
        return {
            row.doc_id
            for row in mix_documents(tree, MixConfig(LEVELS, **kwargs)).collect()
        }

    baseline_ids = sample_doc_ids(share=0.1)
    assert baseline_ids < sample_doc_ids(share=0.3)
    assert baseline_ids != sample_doc_ids(share=0.1, seed=1)


def test_samples_duplicates_together_and_skips_blank_texts(spark):
    rows = [(None, "a b c", "web", None, None)] * 2 + [
        (1, None, "web", None, None),
        (2, " ", "web", "en", "a"),
    ]
    mix_df = mix_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), MixConfig(LEVELS, tokens=4)
    )
    assert Counter(mix_df.select("doc_id", "n_tokens", "tokens_taken").collect()) == {
        (None, 3, 2): 2
    }


def test_negative_weight_raises():
    with pytest.raises(ValueError, match="negative"):
        MixConfig([MixLevel("source", {"a": -1})])
