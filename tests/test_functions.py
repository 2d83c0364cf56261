"""Unit tests for the text normalization and parsing column functions."""

import sys
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from toolcrib.functions import dimensions, numbers, text
from toolcrib.functions.search_text import search_text
from toolcrib.sources.constants import create_local_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(function, inputs) -> dict:
        df = create_local_dataframe(spark, zip(inputs), "value string").select(
            "value", function(F.col("value"))
        )
        return dict(zip(*(column.to_pylist() for column in df.toArrow().columns)))

    return evaluate


def test_whitespace_handling_matches_python_split(apply):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000 and code < 0x20000
    ]
    texts = [
        f"{character}a{character}{character}b{character}" for character in characters
    ]
    assert apply(text.clean, texts) == {
        value: " ".join(value.split()) for value in texts
    }


def test_cleaning_handles_null_tokens_and_long_text(apply):
    long_text = "word " * 200_000
    expected = {
        None: "",
        "": "",
        " NaN\n": "",
        "None": "",
        "nano": "nano",
        "none left": "none left",
        "N/A": "N/A",
    }
    expected |= {long_text: long_text.strip(), long_text.strip(): long_text.strip()}
    assert apply(text.clean, expected) == expected
    assert apply(text.is_blank, expected) == {
        value: not cleaned for value, cleaned in expected.items()
    }
    assert apply(text.collapse, [" NaN\n"]) == {" NaN\n": "NaN"}


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            numbers.normalize_number,
            {"  k-700 ": "K-700", "00 71/b.2": "0071/B.2", "none": "", "n one": "NONE"},
        ),
        (
            numbers.is_placeholder,
            {"N/A": True, "--": True, "": True, "---": False, "4711": False},
        ),
        (
            numbers.normalize_stored_assembly,
            {" ca# 47-11/b.1\t": "CA4711B1", "4711_2": "4711_2", None: None},
        ),
        (
            text.is_true_flag,
            {"TRUE": True, "1": True, "Yes": True, "y": True, "t": False, "": False},
        ),
        (
            text.parse_row_number,
            {
                " 007\t": 7,
                "0": 0,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "12.0": None,
            },
        ),
        (text.words, {'Top  Sub,4"|(x):y;': ["top", "sub", "4", "x", "y"], None: []}),
        (
            text.skeletons,
            {
                "Washer wshr, Left-Hand ALLOY": ["wshr", "lfth", "ally"],
                "4 3/8": ["4", "3/8"],
            },
        ),
        (text.base_name, {"drop/1/a b.xlsx": "a b.xlsx", "a.xlsx": "a.xlsx"}),
    ],
)
def test_column_function_returns_expected_values(apply, function, expected):
    assert apply(function, expected) == expected


def test_normalize_assembly_query(apply):
    expected = {
        "ca# 47-11": "4711",
        "CA#": "CA",
        "cable": "CABLE",
        "CA KIT55": "KIT55",
        "CACA5": "CA5",
        "#": "",
    }
    expected |= {
        f"{phrase.title()}  CA# 4711": "4711" for phrase in numbers.ASSEMBLY_QUERY_WORDS
    }
    assert apply(numbers.normalize_assembly_query, expected) == expected


def test_invalid_reason_returns_first_failed_check(spark):
    expected = [
        ("", "", "blank_part_number"),
        ("TBD", "", "placeholder_part_number"),
        ("4711", "", "blank_description"),
        ("4711", "N/A", ""),
    ]
    df = create_local_dataframe(
        spark, [row[:2] for row in expected], "number string, description string"
    )
    assert (
        df.select("*", numbers.invalid_reason("number", "description")).collect()
        == expected
    )


def test_search_text_skips_blanks_and_placeholders(spark):
    df = create_local_dataframe(
        spark,
        [("007", "n / a", "Top Sub"), ("-", "", "TBD")],
        "a string, b string, c string",
    )
    texts = df.select(
        search_text({"c": "Description", "b": "Size", "a": "Part Number"})
    ).collect()
    assert texts == [("Description: Top Sub | Part Number: 007",), ("",)]


def test_dimension_parsing(apply):
    valid_cases = dict.fromkeys(
        ["4 3/8", "4-3/8 IN", ' 4.375"', "35/8", "111.125mm"], Fraction(35, 8)
    )
    valid_cases |= {
        "1.00005": Fraction(100005, 100000),
        "1/32": Fraction(1, 32),
        "0": Fraction(0),
        "1 mm": Fraction(5, 127),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "-",
            "3/0",
            "3/00",
            "4 - 5",
            "-4",
            "4,5",
            "4.",
            "1234567890",
            "4 ft",
            "1 2",
        ]
    )
    assert apply(dimensions.inches, valid_cases) == pytest.approx(
        {key: float(value) for key, value in valid_cases.items()}
    )
    assert apply(dimensions.ticks, valid_cases) == {
        key: (value * 20_000 + 1) // 2 for key, value in valid_cases.items()
    }
    assert (
        apply(dimensions.inches, invalid_cases)
        == apply(dimensions.ticks, invalid_cases)
        == invalid_cases
    )
