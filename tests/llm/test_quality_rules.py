"""Tests for text statistics against a brute-force reference, and for the label model against known ground truth."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    junk,
    prose,
    make_docs_df,
    extract_words,
)
from tillhouse.llm.quality_rules import (
    AGAINST,
    RULES,
    fit_label_model,
    judge_by_rules,
    rule_votes,
)


def brute_force(text):
    words = extract_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_distinct_words": len(set(words)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAb#é \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        words[:49],
        words,
        words[:39] + words[:13],
        words[:38] + words[:13],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *map(" ".join, boundary_cases),
        prose(1, 200_000),
    ]
    expected = list(map(brute_force, texts))
    assert [stats["base_failed"] for stats in expected[-5:-1]] == [
        True,
        False,
        False,
        True,
    ]
    rows = collect_sorted_by_id(judge_by_rules(make_docs_df(spark, texts)))
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert not any(row.kept and row.base_failed for row in rows)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    votes = [
        ([label * rng.choices([1, -1, 0], [a, 1 - a, 0.25])[0] for a in accuracies],)
        for label in true_labels
    ]
    model = fit_label_model(
        spark.createDataFrame(votes, "votes array<int>"), len(accuracies)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_rejects_junk_but_keeps_text_with_one_negative_vote(spark):
    repetitive_text = prose(999, 300).replace("\n", " ") + "\nAnd so on." * 12
    texts = [
        repetitive_text,
        *(prose(seed, 200) for seed in range(1, 160)),
        *(junk(seed, 200) for seed in range(40)),
    ]
    rows = collect_sorted_by_id(judge_by_rules(make_docs_df(spark, texts)))
    assert rows[0].votes.count(AGAINST) == 1
    assert [row.kept for row in rows] == [True] * 160 + [False] * 40


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [
        prose(seed, 50 + 3 * seed, lang)
        for seed in range(60)
        for lang in ("en", "de", "fr")
    ]
    assert all(row.kept for row in judge_by_rules(make_docs_df(spark, texts)).collect())


def test_rejects_too_many_rules():
    with pytest.raises(ValueError, match="rules"):
        rule_votes(RULES * 2)
