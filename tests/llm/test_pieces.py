"""Tests for shared-prefix segmentation against the SentencePiece library and brute-force references."""

import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    junk,
    prose,
    make_docs_df,
)
from tillhouse.llm.pieces import decode_pieces, encode_pieces
from tillhouse.llm.segmentation import Segmenter

ALL_WORDS = sorted(
    "".join(letters) for length in range(8) for letters in product("abc", repeat=length)
)


def random_pieces(rng):
    return {
        "a",
        "b",
        "c",
        *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(30)),
    }


def all_segmentations(word, pieces):
    prefixes = [
        word[:length] for length in range(1, len(word) + 1) if word[:length] in pieces
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in all_segmentations(word[len(prefix) :], pieces)
        ]
        if word
        else [[]]
    )


def apply_bpe_merges(word, priorities):
    symbols = list(word)
    while candidates := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in priorities
    ]:
        pos = max(candidates, key=lambda i: priorities[symbols[i] + symbols[i + 1]])
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(3))
def test_unigram_model_finds_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(random_pieces(rng))}
    for word, pieces in zip(
        ALL_WORDS, Segmenter(scores, by_merges=False).segment(ALL_WORDS), strict=True
    ):
        best_score = max(
            sum(map(scores.get, segmentation))
            for segmentation in all_segmentations(word, scores)
        )
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            word,
            pytest.approx(best_score),
        )


@pytest.mark.parametrize("seed", range(10))
def test_bpe_model_matches_greedy_merging_with_tied_priorities(seed):
    rng = random.Random(seed)
    priorities = {
        piece: -float(rng.randrange(12)) for piece in sorted(random_pieces(rng))
    }
    words = [*ALL_WORDS, "ab?ab", "??"]
    assert list(Segmenter(priorities, by_merges=True).segment(words)) == [
        apply_bpe_merges(word, priorities) for word in words
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    rng = random.Random(0)
    vocabulary = [
        processor.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(processor))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1, 30_000, lang) for lang in SYLLABLES),
        *map(junk, range(4)),
        *("".join(rng.choices(vocabulary, k=200)) for _ in range(100)),
        *(f"{' ' * spaces}x;\r\n{' ' * spaces}" for spaces in range(40)),
        "<s> </s> <unk> <0x41>",
    ]
    encoded_df = encode_pieces(make_docs_df(spark, texts), piece_model, verify=True)
    rows = collect_sorted_by_id(decode_pieces(encoded_df.drop("text"), piece_model))
    assert [row.token_ids for row in rows] == [
        None if text is None else processor.encode(text) for text in texts
    ]
    assert [row.text for row in rows] == texts
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or []) for row in rows
    )


def test_literal_word_boundary_marker_decodes_to_space(spark, piece_model):
    row = decode_pieces(
        encode_pieces(make_docs_df(spark, ["a▁b"]), piece_model, verify=True),
        piece_model,
    ).first()
    assert (row.text, row.round_trip) == ("a b", False)


def test_decode_handles_special_and_invalid_token_ids(spark, piece_model):
    hello_ids = SentencePieceProcessor(model_file=piece_model).encode("Hello")
    invalid_byte_id = 3 + 0xFF
    data = [
        (0, [1, *hello_ids, 2]),
        (1, [*hello_ids, invalid_byte_id]),
        (2, [*hello_ids, None, -5, 99_999]),
        (3, []),
        (4, None),
    ]
    rows = collect_sorted_by_id(
        decode_pieces(
            spark.createDataFrame(data, "doc_id int, token_ids array<int>"), piece_model
        )
    )
    assert [row.text for row in rows] == [
        "Hello",
        "Hello\ufffd",
        "Hello ⁇  ⁇  ⁇ ",
        "",
        None,
    ]
