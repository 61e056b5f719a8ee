"""All numbers, addresses and keys here are made up for the tests."""

import ipaddress
import random
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridegauge.llm.pseudonyms import feistel, pseudonymize
from tests.llm.corpus import table
from tests.llm.plain_pseudonyms import ReferencePseudonymizer

KEY = "made up for the test"
VALID = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["001-01-0001", "665-12-3456", "667-12-3456", "899-99-9999"],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["jo.doe+7@example.com", "JO.DOE+7@EXAMPLE.COM"],
    "date": [
        *("2024-02-29", "2024/02/29", "29.02.2024", "02/29/2024"),
        *("29 February 2024", "February 29, 2024"),
    ],
}
INVALID = [
    *("4111111111111112", "x4111111111111111", "DE88370400440532013000", "666-12-3456"),
    *(
        "123-00-4567",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "2099-12-31",
        "555-0143",
        "a@b",
    ),
]
VALUES = [value for values in VALID.values() for value in values]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    values = VALUES + INVALID
    df = table(
        spark, [(doc_id, f"née ({value}).") for doc_id, value in enumerate(values)]
    )
    return {values[row.doc_id]: row for row in pseudonymize(df, KEY).collect()}


def extract_pseudonyms(rows_by_value: dict, kind: str) -> list[str]:
    return [
        rows_by_value[value].text[len("née (") : -len(").")] for value in VALID[kind]
    ]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_replaces_only_valid_values_and_preserves_format(replaced):
    def get_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    for kind, values in VALID.items():
        for value, pseudonym in zip(values, extract_pseudonyms(replaced, kind)):
            assert replaced[value].pii_kinds == [kind] and pseudonym != value
            assert (
                get_format_mask(pseudonym) == get_format_mask(value)
                or "February" in value
            )
    for value in INVALID:
        assert (replaced[value].text, replaced[value].pii_kinds) == (
            f"née ({value}).",
            [],
        )


def test_pseudonyms_pass_format_validation(replaced):
    for card in map(digits, extract_pseudonyms(replaced, "card")):
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(card[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    for iban in extract_pseudonyms(replaced, "iban"):
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert all(
        ipaddress.ip_address(text).version == 4
        for text in extract_pseudonyms(replaced, "ip")
    )


def test_pseudonyms_are_consistent_across_formats(replaced):
    for kind, n_formats in {"card": 2, "iban": 2, "phone": 3}.items():
        assert (
            len(
                {
                    digits(text)[-10:]
                    for text in extract_pseudonyms(replaced, kind)[:n_formats]
                }
            )
            == 1
        )
    lower, upper = extract_pseudonyms(replaced, "email")
    assert lower.upper() == upper and lower.endswith("@example.com")
    date_formats = (
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d %B %Y",
        "%B %d, %Y",
    )
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    extract_pseudonyms(replaced, "date"),
                    date_formats,
                )
            )
        )
        == 1
    )


def test_restoring_adjacent_values_requires_correct_key(spark, replaced):
    text = " ".join(VALUES[::-1])
    result_df = pseudonymize(table(spark, [(1, text)]), KEY)
    (row,) = result_df.collect()
    assert row.pii_kinds == [replaced[value].pii_kinds[0] for value in VALUES[::-1]]
    pseudonymized_df = table(spark, [(1, row.text)])
    assert pseudonymize(pseudonymized_df, KEY, restore=True).first().text == text
    assert (
        pseudonymize(pseudonymized_df, "another made-up key", restore=True).first().text
        != text
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_feistel_network_permutes_entire_domain(spark):
    domain = list(map(list, product(range(7), range(10), range(3))))
    df = spark.createDataFrame(
        [(numerals,) for numerals in domain], "numerals array<int>"
    )
    permuted = feistel(F.col("numerals"), F.lit([7, 10, 3]), F.lit(KEY))
    pairs = df.select("numerals", permuted).collect()
    assert sorted(output for _, output in pairs) == domain
    assert sum(value == output for value, output in pairs) < 8


ADJACENT_NUMBER_CASES = [
    ("paid in 2024 {}", "4111 1111 1111 1111"),
    ("{} {} 4000", "5500 0000 0000 0004", "4111 1111 1111 1111"),
    ("room 202 555 {}", "4111 1111 1111 1111"),
    ("to {} 100 EUR", "BE68 5390 0754 7034"),
    ("{} OK", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("{} {}", "+44 20 7946 0958", "12 March 2024"),
    ("{} {}", "+49 30 123456", "12 March 2024"),
    ("{}. 3 lines, or {} 24 hours a day", "+44 20 7946 0958", "+44 (0)20 7946 0958"),
    ("from {} to {}, {}T10:00", "25/12/2024", "3/7/2024", "2024-01-31"),
    (
        "'<{}>' {} {}",
        "josé.garcía@example.com",
        "иван@пример.example",
        "long" * 30 + "@a.example",
    ),
]


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    distinct_values = sorted(
        {value for _, *values in ADJACENT_NUMBER_CASES for value in values}
    )
    texts = [
        *distinct_values,
        *(text.format(*values) for text, *values in ADJACENT_NUMBER_CASES),
    ]
    rows = pseudonymize(table(spark, enumerate(texts)), KEY).collect()
    actual = {texts[row.doc_id]: row.text for row in rows}
    for value in distinct_values:
        original, pseudonym = (
            text.partition("@")[0] for text in (value, actual[value])
        )
        assert sum(a != b for a, b in zip(original, pseudonym)) > len(original) / 5
    for text, *values in ADJACENT_NUMBER_CASES:
        assert actual[text.format(*values)] == text.format(*map(actual.get, values))
    assert (
        actual["+44 (0)20 7946 0958"].replace("(0)", "") == actual["+44 20 7946 0958"]
    )


def test_pii_dense_texts_match_brute_force_reference(spark):
    rng = random.Random(3)
    reference = ReferencePseudonymizer(KEY)
    adjacent_values = [
        value
        for _, *values in ADJACENT_NUMBER_CASES
        for value in values
        if value[:3] != "+49"
    ]
    fragments = [
        *VALUES,
        *INVALID,
        *adjacent_values,
        *"2024 4000 12 7 100 EUR May née 5555 1.2".split() * 3,
    ]
    separators = [" ", " ", " ", ", ", ". ", "\n", " - ", " (", "/", "; "]
    texts = [
        "".join(rng.choice(pool) for pool in (fragments, separators) * 8)
        for _ in range(250)
    ]
    actual = pseudonymize(table(spark, enumerate(texts)), KEY).collect()
    for row in actual:
        assert (row.text, row.pii_kinds) == reference.text(texts[row.doc_id]), texts[
            row.doc_id
        ]


def test_long_numeric_text_is_fully_pseudonymized(spark):
    row = pseudonymize(table(spark, [(1, "192.0.2.17 2024 " * 1000)]), KEY).first()
    assert row.text == f"{ReferencePseudonymizer(KEY).ip('192.0.2.17')} 2024 " * 1000
