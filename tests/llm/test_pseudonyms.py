"""Tests for format-preserving pseudonymization. All keys, addresses, numbers and dates are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, make_docs_df
from tillhouse.llm.feistel import FeistelCipher
from tillhouse.llm.pseudonyms import pseudonymize

KEY = b"made-up test key"

PII_KINDS = {
    "Ann.Lee42@mail7.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "2020-02-29": "date",
    "29/02/2020": "date",
    "02/29/2020": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymize_values(spark, values, key=KEY):
    return [
        row.text
        for row in collect_sorted_by_id(
            pseudonymize(make_docs_df(spark, list(values)), key)
        )
    ]


def shape(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_cipher_is_a_permutation(size):
    assert sorted(
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ) == list(range(size))


def test_preserves_format_and_reports_span_for_each_pii_kind(spark):
    rows = collect_sorted_by_id(
        pseudonymize(
            make_docs_df(spark, [f"Né: {value}!! OK." for value in PII_KINDS]), KEY
        )
    )
    for (value, kind), row in zip(PII_KINDS.items(), rows):
        assert row.pseudonyms == [(kind, 4, 4 + len(value))]
        assert value not in row.text
        assert (row.text[:4], shape(row.text[4:-6]), row.text[-6:]) == (
            "Né: ",
            shape(value),
            "!! OK.",
        )


def test_pseudonyms_pass_validation_for_their_pii_kind(spark):
    pseudonyms = dict(zip(PII_KINDS, pseudonymize_values(spark, PII_KINDS)))
    card_digits = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"]).version == 4
    assert datetime.strptime(pseudonyms["02/29/2020"], "%m/%d/%Y").day > 12
    second_pass_rows = collect_sorted_by_id(
        pseudonymize(make_docs_df(spark, list(pseudonyms.values())), KEY)
    )
    assert [row.pseudonyms[0].kind for row in second_pass_rows] == list(
        PII_KINDS.values()
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    plain_card, spaced_card, intl_phone, national_phone, lower_email, upper_email = (
        pseudonymize_values(
            spark,
            [
                "4111111111111111",
                "4111 1111 1111 1111",
                "+1 (202) 555-0143",
                "202.555.0143",
                "bo@ex.org",
                "BO@EX.ORG",
            ],
        )
    )
    assert (plain_card, extract_digits(intl_phone), lower_email.upper()) == (
        extract_digits(spaced_card),
        f"1{extract_digits(national_phone)}",
        upper_email,
    )
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y", "%Y-%m-%dT10:30"]
    date_pseudonyms = pseudonymize_values(
        spark, [date(1984, 11, 23).strftime(fmt) for fmt in formats]
    )
    assert (
        len(
            {
                datetime.strptime(text, fmt).date()
                for text, fmt in zip(date_pseudonyms, formats)
            }
        )
        == 1
    )


def test_pseudonyms_are_collision_free_and_key_dependent(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(1500)]
    values = {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    values = sorted(
        values | {f"10.0.{high}.{low}" for high in range(12) for low in range(256)}
    )
    pseudonyms = pseudonymize_values(spark, values)
    assert len(set(pseudonyms)) == len(values)
    assert (
        sum(
            map(
                str.__eq__,
                pseudonyms,
                pseudonymize_values(spark, values, b"another made-up key"),
            )
        )
        < 5
    )


def test_invalid_values_and_texts_without_pii_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "000-12-3456",
        "256.1.1.1",
        "2021-02-29",
    ]
    non_pii = [
        "version 1.2.3.4.5 of CC BY 4.0.",
        "sha a4111111111111111f",
        "in 1999, 12 of 365",
        "@home",
        prose(1),
    ]
    texts = [*invalid, *non_pii, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(pseudonymize(make_docs_df(spark, texts), KEY))
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in texts
    ]


def test_detects_adjacent_values_at_end_of_long_text(spark):
    values = [
        "May 1, 2001",
        "BE68 5390 0754 7034",
        "+1 (202) 555-0143",
        "192.0.2.17",
        "4111111111111111",
        "a@ex.org",
    ]
    filler = f"{prose(1, 50_000)} {'a.' * 50_000} {'1' * 50_000} "
    row = pseudonymize(
        make_docs_df(spark, [filler + " ".join(values).replace("7034", "7034 EUR")]),
        KEY,
    ).first()
    assert row.text.startswith(filler)
    assert [
        row.text[span.start : span.stop] for span in row.pseudonyms
    ] == pseudonymize_values(spark, values)


def test_email_without_replaceable_characters_is_unchanged(spark):
    assert pseudonymize_values(spark, ["_@-.org"]) == ["_@-.org"]


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_docs_df(spark, []), b"")
