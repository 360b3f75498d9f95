"""Test language identification on held-out texts, including rejection of ambiguous input."""

import pytest

from tests.llm.corpus import SYLLABLES, collect_sorted_by_id, prose, make_docs_df
from tillhouse.llm.language_id import MODEL_BYTES, fit_dictionaries, identify_languages


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["fr", "fr", "fr", "de", "de", "en"] * 30
    rows = [
        (doc_id, prose(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    invalid_rows = [
        (900, None, "xx"),
        (901, "1234 !!", "yy"),
        (902, prose(1), None),
        (None, prose(2), "en"),
    ]
    return spark.createDataFrame(
        rows + rows[:3] + invalid_rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled, dictionary_bytes=2**14)


def test_dictionaries_are_bounded_ranked_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert list(dictionaries) == ["fr", "de", "en"]
    assert all(4000 < len(content) <= 2**14 for content in dictionaries.values())
    assert (
        fit_dictionaries(labelled.repartition(3), dictionary_bytes=2**14)
        == dictionaries
    )


def test_identifies_held_out_texts_of_any_length_and_case(spark, dictionaries):
    cases = [
        (lang, prose(1000 + num_words, num_words, lang))
        for lang in SYLLABLES
        for num_words in (15, 60, 400, 50_000)
    ]
    cases += [(lang, text.upper()) for lang, text in cases]
    rows = collect_sorted_by_id(
        identify_languages(
            make_docs_df(spark, [text for _, text in cases]), dictionaries
        )
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(row.score > 0.9 and not row.rejected for row in rows)


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    text = f"{prose(1, 2000, 'en')} {prose(2, 20_000, 'de')}"
    assert (
        identify_languages(make_docs_df(spark, [text]), dictionaries).first().lang_pred
        == "de"
    )


def test_tie_predicts_most_frequent_language_and_is_rejected(spark, dictionaries):
    row = identify_languages(
        make_docs_df(spark, ["日本語のテキスト"]), dictionaries
    ).first()
    assert row[2:] == ("fr", pytest.approx(1 / 3), 0, True)


def test_higher_min_margin_rejects_mixed_language_text(spark, dictionaries):
    texts = [
        f"{prose(5000, 150, 'fr')} {prose(5001, 120, 'de')}",
        prose(5002, 270, "de"),
    ]
    rows = collect_sorted_by_id(
        identify_languages(make_docs_df(spark, texts), dictionaries, min_margin=0.08)
    )
    assert [row.rejected for row in rows] == [True, False]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    rows = identify_languages(
        make_docs_df(spark, [None, "", " \n", "12 + 3 = 15", "🙂"]), dictionaries
    ).collect()
    assert {row[2:] for row in rows} == {("und", 0, 0, True)}


def test_empty_model_rejects_and_single_language_model_accepts(
    spark, labelled, dictionaries
):
    docs = make_docs_df(spark, [prose(1)])
    assert identify_languages(docs, fit_dictionaries(labelled.limit(0))).first()[
        2:
    ] == ("und", 0, 0, True)
    assert identify_languages(docs, {"de": dictionaries["de"]}).first()[2:] == (
        "de",
        1,
        1,
        False,
    )


def test_fit_raises_when_model_exceeds_size_limit(labelled):
    with pytest.raises(ValueError, match="too many"):
        fit_dictionaries(labelled, dictionary_bytes=MODEL_BYTES // 2)
