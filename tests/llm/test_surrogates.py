"""Tests for PII pseudonymization. All names, numbers and credentials here are synthetic."""

import hashlib
import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries, surrogates
from cohortflow.llm.entities import GIVEN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_stored_rows,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, collect_tuples

TEXTS = {
    "email": "ana.ruiz7@mail.example.org ANA.RUIZ7@MAIL.EXAMPLE.ORG ana.ruiz8@mail.example.org",
    "phone": "+1 (202) 555-0143;202.555.0143;+49 30 5550 1234",
    "card": "4111 1111 1111 1111;4111111111111111;4111111111111112",
    "ssn": "000-12-3456",
    "ip": "192.0.2.17 192.0.2.17 192.0.2.18",
    "secret": 'token = "0123456789abcdef0123" ghp_MadeUpForTheTest12345',
    "latin": "Mary Holt met Mr. Brandt. Ms. Holt and Brandt left, then Mary. Holtz stayed.",
    "cyrillic": "Ольга Смирнова и Иван Смирнов",
    "greek": "Ελένη Παππά",
    "clean": "On 2020-01-02 version 1.2.3 cost 1,234.56; pi is 3.14159265358979, not 999.1.1.1.",
}


def shape(text):
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(number[::-1]))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def apply_surrogates(spark, texts, key=b"test key"):
    result_df = surrogates.pseudonymize(make_documents(spark, enumerate(texts)), key)
    return [text for _, text, _ in sorted(collect_tuples(result_df))]


@pytest.fixture(scope="module")
def found(spark):
    return dict(zip(TEXTS, apply_surrogates(spark, TEXTS.values())))


@pytest.mark.parametrize("kind", ["email", "phone", "card", "ssn", "ip", "secret"])
def test_replaces_identifiers_and_preserves_format(found, kind):
    assert shape(found[kind]) == shape(TEXTS[kind])
    assert not any(
        part in found[kind] for part in re.findall(r"[^ ;]{8,}", TEXTS[kind])
    )


def test_same_entity_gets_same_surrogate_across_formats(found):
    email, uppercase_email, other_email = found["email"].split()
    assert email == uppercase_email.lower() != other_email and email.endswith(".org")
    international_phone, national_phone, foreign_phone = found["phone"].split(";")
    assert digits(international_phone) == "1" + digits(
        national_phone
    ) and foreign_phone.startswith("+49 ")
    spaced_card, card, invalid_card = map(digits, found["card"].split(";"))
    assert (
        spaced_card == card
        and card[0] == "4"
        and passes_luhn(card)
        and not passes_luhn(invalid_card)
    )
    ip, repeated_ip, other_ip = map(ipaddress.IPv4Address, found["ip"].split())
    assert ip == repeated_ip != other_ip
    assert re.fullmatch(r'token = "[0-9a-f]{20}" ghp_\w+', found["secret"])


def test_name_surrogates_preserve_gender_script_and_coreference(found):
    latin_pattern = (
        r"(\w+) (\w+) met Mr\. (\w+)\. Ms\. \2 and \3 left, then \1\. Holtz stayed\."
    )
    given_name, holt_surrogate, brandt_surrogate = re.fullmatch(
        latin_pattern, found["latin"]
    ).groups()
    assert given_name in set(GIVEN_NAMES["latin", "female"]) - {"Mary"}
    assert (shape(holt_surrogate), shape(brandt_surrogate)) == ("Aaaa", "Aaaaaa")
    assert holt_surrogate != "Holt" and brandt_surrogate != "Brandt"
    cyrillic_pattern = r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов"
    female_name, surname_stem, male_name = re.fullmatch(
        cyrillic_pattern, found["cyrillic"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert surname_stem != "Смирн"
    assert (
        re.fullmatch(r"\w+ [Α-Ω][α-ω]{4}", found["greek"])
        and "Ελένη" not in found["greek"]
    )


def test_surrogates_are_deterministic_per_key_and_other_text_is_unchanged(spark, found):
    assert found["clean"] == TEXTS["clean"]
    long_prefix = "a.b " * 200_000
    rerun_texts = apply_surrogates(
        spark, [*EDGE_CASE_TEXTS, long_prefix + TEXTS["email"]]
    )
    assert rerun_texts == [*EDGE_CASE_TEXTS, long_prefix + found["email"]]
    assert apply_surrogates(spark, [TEXTS["email"]], b"another key") != [found["email"]]


def test_hmac_matches_standard_library(spark):
    expected = hmac.new(
        hashlib.sha256(b"k").digest(), "é".encode(), "sha256"
    ).hexdigest()
    assert_rows_equal(
        spark.range(1).select(surrogates._hmac(b"k", F.lit("é"))), [(expected,)]
    )


def test_surrogates_are_unique_and_exclude_originals_in_small_value_space(spark):
    originals = [f"{a}@{b}.org" for a in "aeiou" for b in "aei"]
    replacements = apply_surrogates(spark, originals)
    assert len(set(replacements)) == len(originals) and not set(replacements) & set(
        originals
    )


def test_preserves_and_pseudonymizes_all_rows_including_null_ids(spark, found):
    documents_df = make_dirty_documents(
        spark, {1: TEXTS["ssn"], 2: None}, "names", "text_key", "n_replaced"
    )
    result_df = surrogates.pseudonymize(documents_df, b"test key")
    assert result_df.columns == documents_df.columns
    pseudonymized_rows = [(doc_id, found["ssn"], 1) for doc_id in (1, 1, None)]
    expected = [
        (*row, "extra") for row in [*pseudonymized_rows, (1, "", 0), (2, None, 0)]
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_replaced", "names"), expected
    )
    assert_rows_equal(surrogates.pseudonymize(make_documents(spark, [])), [])


def test_replaces_all_identifiers_in_sample_data(spark, sample_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\(\d+\) \d+-\d+|\d{16}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}"
    )
    rows = queries.pseudonymize_documents(spark, sample_tables).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        identifiers, row = pii_pattern.findall(text), rows_by_id[doc_id]
        assert row.n_replaced == len(identifiers)
        assert not any(identifier in row.text for identifier in identifiers)
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", text)
