"""Test that pseudonyms are format-preserving, consistent and reversible. All data and keys are fake."""

import ipaddress
import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.feistel import FeistelPermutation
from millrace.llm.personal_formats import iban_remainder, luhn_remainder
from millrace.llm.pseudonyms import pseudonymize, depseudonymize, rewrite
from millrace.session import configured
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import EDGE_CASE_ROWS, table, with_conflicting_columns

TEST_KEY = b"a key that is only for tests"
FORWARD = FeistelPermutation(TEST_KEY)
BACK = FeistelPermutation(TEST_KEY, step=-1)

VALUES = {
    "Jo.Doe+7@mail.example.com": "email",
    "josé@exämple.org": "email",
    "BE68 5390 0754 7034": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "192.0.2.17": "ipv4",
    "2001:db8:85a3::8a2e:370:7334": "ipv6",
    "FE80::A:1F": "ipv6",
    "4111111111111111": "card",
    "4111 1111 1111 1112": "card",
    "3782-822463-10005": "card",
    "123-45-6789": "ssn",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "3/7/1985": "date",
    "25/12/1984": "date",
    "1984/12/25": "date",
    "12-25-1984": "date",
    "25-12-1984": "date",
    "March 3, 1990": "date",
    "17 September 1975": "date",
    "04-May-2001": "date",
    "(202) 555 0143": "phone",
    "202 555 0143": "phone",
    "202 555-0143": "phone",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymize_text(text):
    return rewrite(text, FORWARD)[0]


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1_000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [FORWARD.number(value, size, "t") for value in range(size)]
    assert (
        [BACK.number(value, size, "t") for value in outputs]
        == sorted(outputs)
        == [*range(size)]
    )
    assert size == 1 or all(value != permuted for value, permuted in enumerate(outputs))


def test_different_keys_and_tweaks_give_unrelated_permutations():
    variants = [
        (FORWARD, "a"),
        (FORWARD, "b"),
        (FeistelPermutation(TEST_KEY + b"!"), "a"),
    ]
    outputs = [
        {cipher.number(value, 10**9, tweak) for value in range(50)}
        for cipher, tweak in variants
    ]
    assert len(set.union(*outputs)) == 150 and "tests" not in repr(FORWARD)


@pytest.mark.parametrize("value", VALUES)
def test_rewrite_replaces_value_and_preserves_format(value):
    text = f"😀 see {value}, or ({value})."
    rewritten, spans = rewrite(text, FORWARD)
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        (VALUES[value], value)
    ] * 2
    assert (
        rewritten == text.replace(value, pseudonymize_text(value))
        and value not in rewritten
    )
    assert shape(rewritten) == shape(text) and rewrite(rewritten, BACK) == (text, spans)


def test_pseudonyms_preserve_checksums_and_validity():
    assert (
        luhn_remainder("4111111111111111")
        == luhn_remainder(pseudonymize_text("4111111111111111"))
        == 0
    )
    assert luhn_remainder(pseudonymize_text("4111111111111112")) == 1
    assert iban_remainder(pseudonymize_text("GB82WEST12345698765432")) == 1
    rng = random.Random(0)
    for _ in range(300):
        ipaddress.IPv4Address(
            pseudonymize_text(str(ipaddress.IPv4Address(rng.getrandbits(32))))
        )
        date.fromisoformat(
            pseudonymize_text(
                date.fromordinal(rng.randint(700_000, 760_000)).isoformat()
            )
        )


@pytest.mark.parametrize(
    "layout", ["%m/%d/%Y", "%Y/%m/%d", "%m-%d-%Y", "%d %b %Y", "%b %d, %Y"]
)
def test_date_pseudonym_is_consistent_across_fixed_width_formats(layout):
    for day in map(date.fromordinal, range(700_000, 760_000, 307)):
        expected = date.fromisoformat(pseudonymize_text(day.isoformat()))
        assert pseudonymize_text(day.strftime(layout)) == expected.strftime(layout)


@pytest.mark.parametrize("layout", ["%d/%m/%Y", "%d-%m-%Y", "%B %d, %Y", "%d %B %Y"])
def test_ambiguous_dates_and_full_month_names_round_trip(layout):
    for day in map(date.fromordinal, range(700_000, 760_000, 307)):
        text = day.strftime(layout)
        assert (
            pseudonymize_text(text) != text == rewrite(pseudonymize_text(text), BACK)[0]
        )


def test_ipv6_pseudonym_is_consistent_across_compressed_and_exploded_forms():
    rng = random.Random(0)
    for _ in range(200):
        address = ipaddress.IPv6Address("2001:db8::1") + rng.getrandbits(
            rng.randint(1, 90)
        )
        pseudonym = ipaddress.IPv6Address(pseudonymize_text(address.compressed))
        assert address != pseudonym and pseudonym.exploded == pseudonymize_text(
            address.exploded
        )


@pytest.mark.parametrize("after", [" BIC GKCCBEBB", " EUR", " 2500"])
def test_iban_match_excludes_trailing_uppercase_letters_and_digits(after):
    for iban in (
        "BE68 5390 0754 7034",
        "ES9121000418450200051332",
        "GB82WEST12345698765432",
    ):
        assert (
            pseudonymize_text(iban + after)
            == pseudonymize_text(iban) + after
            != iban + after
        )


def test_pseudonyms_are_consistent_across_formatting_variants():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonymize_text(text))

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert (
        pseudonym_digits("+1 (202) 555-0143")
        == pseudonym_digits("+12025550143")
        == "1" + pseudonym_digits("202-555-0143")
    )
    assert (
        pseudonymize_text("31.12.1999").split(".")
        == pseudonymize_text("1999-12-31").split("-")[::-1]
    )
    assert pseudonymize_text("JO@Example.org").lower() == pseudonymize_text(
        "jo@example.org"
    )
    assert (
        pseudonymize_text("jo@example.org").split("@")[1]
        == pseudonymize_text("sam@example.org").split("@")[1]
    )


@pytest.mark.parametrize(
    "text",
    [
        "version 4.0 costs 1,234.50 since 1999",
        "2021-02-30 and 13/13/2020 and 1492-10-12",
        "300.1.1.1 and 1.2.3.4.5",
        "000-12-3456 and 666-12-3456",
        "GB83WEST12345698765432",
        "1640995200000 and 411111111111112",
        "at 2012:30:45 by face::add from 00:1a:2b:3c:4d:5e",
        "February 30, 1990 and 31/04/2020 and in May 2020",
        "a row of 100 200 300 4000 5000",
        "x4111111111111111 and me@localhost",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite(text, FORWARD) == (text, [])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*VALUES]), st.sampled_from([", ", " or ", "\n", "; "])
        )
    )
)
def test_adjacent_values_are_replaced_and_restored(parts):
    text = "".join(value + separator for value, separator in parts)
    assert pseudonymize_text(text) == "".join(
        pseudonymize_text(value) + separator for value, separator in parts
    )
    assert rewrite(pseudonymize_text(text), BACK)[0] == text


def test_pseudonymize_replaces_every_format_in_dataframe(spark):
    rows = list(enumerate(VALUES))
    result = pseudonymize(table(spark, rows), TEST_KEY).select("doc_id", "text")
    assert_same_rows(
        result, [(doc_id, pseudonymize_text(value)) for doc_id, value in rows]
    )


def test_edge_case_rows_are_unchanged_and_short_key_is_rejected(spark):
    result = pseudonymize(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), TEST_KEY
    )
    assert_same_rows(
        result.select("doc_id", "text", "pii_spans"), [(*r, []) for r in EDGE_CASE_ROWS]
    )
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(result, b"short")


def test_corpus_pii_is_replaced_and_restored(spark, data_dir, corpus_texts):
    pii_pattern = r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+"
    with configured(spark, {queries.PSEUDONYM_KEY_SETTING: TEST_KEY.decode()}):
        result = queries.pseudonymized_texts(spark, data_dir)
    rows = collect_rows(result.drop("pii_spans"))
    assert sum(count for *_, count in rows) > 20
    for doc_id, text, count in rows:
        values = re.findall(pii_pattern, corpus_texts[doc_id])
        assert count == len(values) and not any(value in text for value in values)
        assert re.sub(pii_pattern, "", text) == re.sub(
            pii_pattern, "", corpus_texts[doc_id]
        )
    assert_same_rows(
        depseudonymize(result, TEST_KEY).select("doc_id", "text"), corpus_texts.items()
    )
