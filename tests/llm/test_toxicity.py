"""Tests for the clause grammar and for learning insults from labels. All abusive sentences are synthetic."""

import random

import pytest

from tests.llm.corpus import collect_sorted_by_id, prose, make_docs_df
from tillhouse.llm.clause_grammar import CASCADE, ClauseGrammar, Symbol
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

INVENTED_INSULTS = ["grolb", "snarfy", "blugwump", "zorkhead"]

WEIGHTS = {
    "What a fine day": 0,
    "An idiot": 1,
    "You are an idiot": 2,
    "You’re a STUPID idiot": 5,
    "You are not an idiot": 0.1,
    "You are never not an idiot": 1,
    "It is not late but you are an idiot": 2,
    "Sam said you are an idiot": 0.2,
    'The word "idiot" is rude': 0.3,
    "Kill the process": 0,
    "Kill yourself": 2,
    "I will kill you": 3,
    "I will never hurt you": 0.15,
    "Thank you. An idiot": 1,
    "An idiotic plan": 0,
}


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for insult in rng.choices(INVENTED_INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def learned_insults(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> dict[str, float]:
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    model = fit_toxicity(
        make_docs_df(spark, toxic_texts + clean_texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    return {
        word: model.lexicon[word][1]
        for word in set(model.lexicon) - set(ToxicityModel().lexicon)
    }


def test_clause_weights_reflect_target_threat_negation_and_reported_speech(spark):
    rows = collect_sorted_by_id(
        score_toxicity(make_docs_df(spark, list(WEIGHTS)), ToxicityModel())
    )
    assert {row.text: row.evidence for row in rows} == pytest.approx(WEIGHTS)
    assert [row.score >= 0.5 for row in rows] == [
        weight >= 2 for weight in WEIGHTS.values()
    ]


def test_composed_transducer_matches_sequential_cascade():
    rng, grammar = random.Random(0), ClauseGrammar()
    for _ in range(2000):
        clause = [
            (Symbol(rng.randrange(Symbol.ABUSE)), rng.random())
            for _ in range(rng.randrange(14))
        ]
        tape = clause
        for state, transition in CASCADE:
            output_tape = []
            for symbol, weight in tape:
                state, output, factor = transition(state, symbol)
                output_tape.append((output, weight * factor))
            tape = output_tape
        assert grammar.weight(clause) == pytest.approx(
            sum(weight for kind, weight in tape if kind == Symbol.ABUSE)
        )


def test_reports_clause_span_at_end_of_long_text(spark):
    text = f"İ {prose(1, 100_000)}. You moron! Bye"
    [clause] = (
        score_toxicity(make_docs_df(spark, [text]), ToxicityModel()).first().clauses
    )
    assert (text[clause.start : clause.stop], clause.weight) == (" You moron", 2)


def test_learns_insults_but_not_co_occurring_words_in_near_duplicates(spark):
    texts = [
        make_toxic_text(doc_id) if doc_id % 5 == 0 else prose(doc_id)
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    near_duplicates = [
        f"grolb snarfy blugwump zorkhead bystander {i}" for i in range(15)
    ]
    labels += [(600 + i, 1) for i in range(len(near_duplicates))] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = make_docs_df(spark, texts + near_duplicates)

    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert set(model.lexicon) - set(ToxicityModel().lexicon) == set(INVENTED_INSULTS)
    held_out_rows = collect_sorted_by_id(score_toxicity(docs_df, model))[400:600]
    assert [row.score >= 0.5 for row in held_out_rows] == [
        row.doc_id % 5 == 0 for row in held_out_rows
    ]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact copies", "near copies"])
def test_learns_insults_despite_heavily_duplicated_long_text(spark, ending):
    long_text = " ".join(f"harmless{i}" for i in range(3000))
    texts = [
        make_toxic_text(doc_id) if doc_id % 5 == 0 else prose(doc_id)
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (300 + i, 1) for i in range(50)
    ]
    docs_df = make_docs_df(
        spark, texts + [long_text + ending.format(i) for i in range(50)]
    )

    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert set(INVENTED_INSULTS) <= set(model.lexicon)
    held_out_rows = collect_sorted_by_id(score_toxicity(docs_df, model))[200:300]
    assert [row.score >= 0.5 for row in held_out_rows] == [
        row.doc_id % 5 == 0 for row in held_out_rows
    ]


def test_duplicate_texts_count_once_with_majority_label(spark):
    toxic_texts = ["grolb one", "grolb two", "kind one", "kind two"] + [
        "grolb bystander"
    ] * 40
    assert learned_insults(spark, toxic_texts, ["kind one", "kind two"] * 2) == {
        "grolb": 3 / 3.5
    }


@pytest.mark.parametrize("page_words", [4, 1000])
def test_paginated_selection_matches_greedy_selection_over_all_words(
    spark_at_scale, monkeypatch, page_words
):
    monkeypatch.setattr("tillhouse.llm.toxicity._PAGE_WORDS", page_words)
    rng = random.Random(0)
    vocabulary = [f"word{i:02}" for i in range(60)]
    texts = [rng.sample(vocabulary, 6) for _ in range(36)]
    toxic_texts, clean_texts = texts[:30], texts[30:]

    postings = {
        word: [doc_id for doc_id, text in enumerate(toxic_texts) if word in text]
        for word in vocabulary
    }
    doc_counts = {
        word: (len(postings[word]), sum(word in text for text in texts))
        for word in vocabulary
    }
    candidates = {
        word: n_toxic / (n_docs + 0.5)
        for word, (n_toxic, n_docs) in doc_counts.items()
        if n_toxic > 1 and n_toxic >= 0.75 * n_docs
    }
    doc_weights = [1.0] * len(toxic_texts)
    expected = {}

    def compute_gain(word):
        return candidates[word] * sum(doc_weights[doc_id] for doc_id in postings[word])

    while compute_gain(best_word := max(candidates, key=compute_gain)) >= 1.25:
        expected[best_word] = candidates.pop(best_word)
        for doc_id in postings[best_word]:
            doc_weights[doc_id] /= 2

    assert (
        learned_insults(
            spark_at_scale, [*map(" ".join, toxic_texts)], [*map(" ".join, clean_texts)]
        )
        == expected
    )


def test_falls_back_to_default_model_without_labels_and_scores_empty_texts_lowest(
    spark,
):
    docs_df = make_docs_df(spark, [None, "", "You idiot"])
    model = fit_toxicity(docs_df, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert model == ToxicityModel()
    null_row, empty_row, toxic_row = collect_sorted_by_id(
        score_toxicity(docs_df, model)
    )
    assert null_row[2:] == empty_row[2:] == (pytest.approx(0, abs=0.01), 0, 0, [])
    assert toxic_row.score > 0.5
