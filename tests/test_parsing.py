"""Tests for parsing numbers, money, keys and categories. Inputs are synthetic and often deliberately malformed."""

import random

import pytest

from riskloom.functions import categories, parsing, sql
from tests.comparing import collect_expr, create_table
from tests.plain_numbers import plain_money, plain_number, plain_whole_number


def parse_values(spark, parser, raw_values) -> dict:
    raw_values = list(raw_values)
    return dict(
        zip(
            raw_values,
            collect_expr(
                create_table(spark, zip(raw_values), "raw string"), parser("raw")
            ),
        )
    )


def test_parses_money(spark):
    valid = {
        "$1,234.50": 1234.5,
        "(500)": 500,
        "-$5": -5,
        "$-5": -5,
        "--5": 5,
        "-+5": -5,
        ".5": 0.5,
    }
    valid |= {"1e5": 1e5, "'1\xa0000'\t": 1000, '"7."': 7}
    invalid = [
        None,
        "",
        "-",
        "---5",
        "+-5",
        "5d",
        "12k",
        "1_000",
        "nan",
        "inf",
        "1e999",
        "٣",
        "0x10",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_values(spark, parsing.money, expected) == expected


def test_parses_numbers(spark):
    expected = {" 4.5\xa0": 4.5, "-.5": -0.5, "+1E2\n": 100}
    expected |= dict.fromkeys(
        [None, "", "4,7", "7f", "5.1%", "NaN", "Infinity", "1e999", "--5", "1 2", "."]
    )
    assert parse_values(spark, parsing.number, expected) == expected


def test_parses_integers_without_precision_loss(spark):
    expected = {
        "12.0": 12,
        " 012 ": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "0e999": 0,
        "0" * 50 + "7": 7,
    }
    expected |= {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [None, "", "12.5", "C-12", str(2**63), "1e-999999999", "1e999999999"]
    )
    expected |= dict.fromkeys(
        ["12." + "0" * 30 + "1", "0." + "9" * 19, "0." + "9" * 40]
    )
    assert parse_values(spark, parsing.whole_number, expected) == expected


@pytest.mark.parametrize(
    ("reader", "plain"),
    [
        (parsing.money, plain_money),
        (parsing.number, plain_number),
        (parsing.whole_number, plain_whole_number),
    ],
)
def test_parsers_match_python_reference_on_random_input(spark, reader, plain):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00112599..--+e$,( \tf", k=rng.randint(0, 7)))
        for _ in range(8000)
    }
    assert parse_values(spark, reader, texts) == {text: plain(text) for text in texts}


def test_employment_type_uses_first_matching_rule(spark):
    expected = {
        "FULL_TIME": "Full-time",
        "Aircraft mechanic": "Full-time",
        "self-employed craftsman": "Full-time",
        "Self_Emp": "Self-employed",
        " pt ": "Part-time",
        "Subcontractor": "Contractor",
        "\tRetired\xa0": "Retired",
        " ": "",
        None: None,
    }
    assert parse_values(spark, categories.employment_type, expected) == expected
    reparsed = parse_values(spark, categories.employment_type, expected.values())
    assert list(reparsed) == list(reparsed.values())


def test_loan_types_are_mapped_or_title_cased(spark):
    unmapped = [
        "AUTO-LOAN",
        "home_loan",
        "2nd lien",
        "builder's loan",
        "prêt ÉTUDIANT",
        "a  b/c",
    ]
    expected = {
        "PERSONNEL": "Personal",
        "MORTGAGE\t": "Home Loan",
        "credit\xa0": "Credit Card",
        " ": "",
        None: None,
    }
    expected |= {text: text.title() for text in unmapped}
    assert parse_values(spark, categories.loan_type, expected) == expected


def test_sql_literals_round_trip(spark):
    texts = ["", "it's", "back\\slash", "${spark.app.name}", "line\nbreak", "Côte"]
    assert collect_expr(spark.range(1), sql.array(map(sql.text, texts))) == [texts]
    assert collect_expr(
        spark.range(1), sql.array(map(sql.double, [0.1, 5e-324, None]))
    ) == [[0.1, 5e-324, None]]
