"""Tests that pseudonyms are valid, format-preserving, consistent for equal values and reversible.

All keys, numbers and addresses are synthetic test data and do not belong to real people.
"""

import itertools
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.feistel import Feistel
from panelcast.llm.pseudonyms import pseudonymize, restore
from panelcast.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows_of

KEY = "made-up key"
PII_VALUES = {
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
    "phone": ["+1 (212) 555-0187", "212-555-0187", "+12125550187", "+44 20 7946 0958"],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.17", "010.255.0.99"],
    "email": [
        "jo.doe+x@mail3.example.com",
        "JO.DOE+X@MAIL3.EXAMPLE.COM",
        "éçüß.я@example.org",
    ],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
}
PII_NEAR_MISSES = (
    "4111111111111112 DE89370400440532013001 666-12-3456 000-12-3456 256.1.1.1 1.2.3.4.5 v1.2.3 "
    "1983-02-29 1899-12-31 x4111111111111111 0.4111111111111111 12345 user@localhost 3 + 4 "
    "1700000000004"
)


def apply_transform(spark, texts, transform=pseudonymize, key=KEY) -> list:
    return sorted(transform(documents(spark, enumerate(texts)), key).collect())


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict:
    values = [
        *itertools.chain(*PII_VALUES.values()),
        "February 29, 1984",
        "29 February 1984",
    ]
    return dict(zip(values, apply_transform(spark, values), strict=True))


def layout(value: str) -> list[str]:
    char_classes = {"9": str.isdigit, "A": str.isupper, "a": str.islower}
    return [
        next((symbol for symbol, matches in char_classes.items() if matches(c)), c)
        for c in value
    ]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("kind", PII_VALUES)
def test_replaces_values_and_preserves_format(pseudonyms, kind):
    for value in PII_VALUES[kind]:
        row = pseudonyms[value]
        assert (
            row.pii_kinds == [kind]
            and row.text != value
            and layout(row.text) == layout(value)
        )


def test_pseudonyms_pass_checksum_and_range_validation(pseudonyms):
    for value in PII_VALUES["card"]:
        reversed_digits = enumerate(
            map(int, reversed(extract_digits(pseudonyms[value].text)))
        )
        assert (
            sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in reversed_digits)
            % 10
            == 0
        )
    for value in PII_VALUES["iban"]:
        iban = pseudonyms[value].text.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        int(n) < 256
        for value in PII_VALUES["ip"]
        for n in pseudonyms[value].text.split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    by_kind = {
        kind: [pseudonyms[value].text for value in values]
        for kind, values in PII_VALUES.items()
    }
    assert by_kind["card"][0] == extract_digits(by_kind["card"][1])
    assert by_kind["iban"][0] == by_kind["iban"][1].replace(" ", "")
    assert len({extract_digits(phone)[-10:] for phone in by_kind["phone"][:3]}) == 1
    assert by_kind["email"][0] == by_kind["email"][1].lower()
    dt = datetime.fromisoformat(by_kind["date"][0])
    assert by_kind["date"][1:3] == [f"{dt:%d.%m.%Y}", f"{dt:%m/%d/%Y}"]
    assert pseudonyms["February 29, 1984"].text == f"{dt:%B} {dt.day}, {dt.year}"
    assert pseudonyms["29 February 1984"].text == f"{dt.day} {dt:%B %Y}"


def test_replaces_and_restores_values_in_free_text(spark, pseudonyms):
    def embed_in_texts(values) -> list[str]:
        long_texts = [
            f"{make_text(0, 30_000)} ({value}).\n{PII_NEAR_MISSES}"
            for value in values[::7]
        ]
        return [
            *long_texts,
            *map(" ".join, itertools.permutations(values, 2)),
            f"{values[-3]}T10:00",
        ]

    texts = embed_in_texts(list(pseudonyms))
    pseudonymized = [row.text for row in apply_transform(spark, texts)]
    assert pseudonymized == embed_in_texts([row.text for row in pseudonyms.values()])
    assert [row.text for row in apply_transform(spark, pseudonymized, restore)] == texts


def test_date_pseudonyms_are_unique_and_key_dependent(spark):
    dates = " ".join(str(date(1999, 1, 1) + timedelta(n)) for n in range(1500))
    first, second = (
        apply_transform(spark, [dates], key=key)[0].text.split()
        for key in (KEY, "another")
    )
    assert len(set(map(date.fromisoformat, first))) == 1500
    assert len({iso_date[:4] for iso_date in first}) > 150
    assert sum(a == b for a, b in zip(first, second, strict=True)) < 3


def test_feistel_network_permutes_entire_domain(spark):
    domain = list(itertools.product(range(3), range(1), range(10), range(7)))
    df = create_local_df(
        spark, [(list(symbols),) for symbols in domain], "symbols array<int>"
    )
    permuted = df.select(
        Feistel(KEY).permute(F.col("symbols"), F.lit([3, 1, 10, 7]), "test")
    )
    outputs = [tuple(row[0]) for row in permuted.collect()]
    assert sorted(outputs) == domain and outputs != domain


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "pii_kinds")
    result = pseudonymize(docs, KEY)
    assert rows_of(result.drop("pii_kinds")) == rows_of(docs.drop("pii_kinds"))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_replaces_only_selected_pii_kinds(spark):
    docs = documents(spark, [(1, "1984-02-29 192.0.2.17")])
    row = pseudonymize(docs, KEY, kinds=["ip"]).first()
    assert row.text.startswith("1984-02-29 ") and row.pii_kinds == ["ip"]
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(docs, KEY, kinds=["name"])


def test_replaces_all_emails_phones_and_ips_in_sample(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    pseudonymized = jobs.pseudonymized_documents(spark, sample_dir).select(
        "doc_id", "text"
    )
    before, after = (
        "\n".join(text for _, text in rows_of(df)) for df in (docs, pseudonymized)
    )
    values = re.findall(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", before)
    assert values and not any(value in after for value in values)
    assert rows_of(
        restore(pseudonymized, jobs.pseudonym_key(spark)).drop("pii_kinds")
    ) == rows_of(docs)
