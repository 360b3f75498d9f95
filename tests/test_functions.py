"""Tests for date, text, money and CSV cell column expressions."""

import csv
import io
import re
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from tests.feeds import BAD_DATES
from tillhouse.functions.csv_cells import split_cells, cast_cell
from tillhouse.functions.dates import month_key, parse_date_strict
from tillhouse.functions.money import to_cents
from tillhouse.functions.text import sql_text, title_cased
from tillhouse.schemas import MONEY


def evaluate(spark, expression, inputs):
    """Evaluate ``expression`` on a ``text`` column containing ``inputs`` and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(inputs, pa.string())}))
    return [row[0] for row in df.select(expression).collect()]


def test_parse_date_strict_supports_full_date_range(spark):
    inputs = ["01-01-0001", "10-10-1582", "29-02-2024", "31-12-9999"]
    expected = [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ]
    assert evaluate(spark, parse_date_strict("text"), inputs) == expected
    assert evaluate(spark, month_key(parse_date_strict("text")), inputs) == [
        "0001-01",
        "1582-10",
        "2024-02",
        "9999-12",
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_strict_returns_null_for_invalid_input(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    nonexistent_dates = ["29-02-2023", "00-01-2024", "01-13-2024"]
    inputs = [
        *BAD_DATES,
        *nonexistent_dates,
        "2024-01-15",
        "15/01/2024",
        "15-01-20245",
        "1 -01-2024",
    ]
    assert set(evaluate(session, parse_date_strict("text"), inputs)) == {None}


@pytest.mark.parametrize("pattern", ["dd-MM-yyyy", "yyyy-MM-dd", "dd/MM/yyyy"])
def test_parse_date_strict_matches_reference_parser_on_two_character_mutations(
    spark, pattern
):
    date_regex = re.sub(
        "yyyy|MM|dd", lambda field: f"(?P<{field[0]}>[0-9]{{{len(field[0])}}})", pattern
    )

    def parse_expected_date(text):
        fields = re.fullmatch(date_regex, text)
        try:
            return fields and date(*map(int, fields.group("yyyy", "MM", "dd")))
        except ValueError:
            return None

    valid_date = pattern.replace("yyyy", "2004").replace("MM", "02").replace("dd", "21")
    inputs = [
        valid_date[:i]
        + replacement_i
        + valid_date[i + 1 : j]
        + replacement_j
        + valid_date[j + 1 :]
        for i, j in combinations(range(len(valid_date)), 2)
        for replacement_i, replacement_j in product(
            ["", "11", *"039 -+/T:\t\0\x7fé٣"], repeat=2
        )
    ]
    assert evaluate(spark, parse_date_strict("text", pattern), inputs) == [
        parse_expected_date(text) for text in inputs
    ]


def test_parse_date_strict_accepts_custom_patterns(spark):
    assert evaluate(
        spark, parse_date_strict("text", "yyyy.MM.dd"), ["2024.01.15", "2024-01-15"]
    ) == [date(2024, 1, 15), None]


def test_title_cased_trims_and_splits_on_spaces_only(spark):
    inputs = [
        "  ABC dEF ",
        "home-office x",
        "\tnorth",
        "a\N{NO-BREAK SPACE}b",
        "öst",
        "",
        None,
    ]
    assert evaluate(spark, title_cased("text"), inputs) == [
        "Abc Def",
        "Home-office X",
        "\tnorth",
        "A\N{NO-BREAK SPACE}b",
        "Öst",
        "",
        None,
    ]


def test_special_characters_round_trip_through_sql_literals(spark):
    inputs = ["it's", "back\\", "\\u0041", "\\%", "two\nlines", "${spark.app.name}", ""]
    assert list(spark.range(1).selectExpr(*map(sql_text, inputs)).first()) == inputs


def test_to_cents_rounds_half_away_from_zero(spark):
    assert evaluate(
        spark, to_cents(F.col("text").cast(MONEY)), ["1.005", "-1.005", "2.67499"]
    ) == [1.01, -1.01, 2.67]


@given(
    st.lists(
        st.lists(st.text('a ,"\\\té', max_size=5), min_size=2, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, split_cells(F.col("text")), buffer.getvalue().splitlines())
        == records
    )


def test_split_cells_returns_null_for_malformed_quoting(spark):
    inputs = ['"a,b', 'a"b,c', '"a"b,c', ' "a",b', '"a""', '"']
    assert set(evaluate(spark, split_cells(F.col("text")), inputs)) == {None}


def test_cast_cell_accepts_only_plain_numbers_that_fit_target_type(spark):
    valid_decimals = ["1", "-0.5", "007.10", "1.000010", "9999999999999.99999"]
    assert evaluate(spark, cast_cell(F.col("text"), MONEY), valid_decimals) == [
        Decimal(text) for text in valid_decimals
    ]
    invalid_decimals = [
        "1.000001",
        "10000000000000",
        "1.",
        ".5",
        "+1",
        " 1",
        "1e3",
        "18,40",
        "15%",
        "NaN",
    ]
    assert set(evaluate(spark, cast_cell(F.col("text"), MONEY), invalid_decimals)) == {
        None
    }
    integer_inputs = ["-2147483648", "2147483648", "2.0"]
    assert evaluate(spark, cast_cell(F.col("text"), IntegerType()), integer_inputs) == [
        -(2**31),
        None,
        None,
    ]
    with pytest.raises(TypeError):
        cast_cell(F.col("text"), DateType())
