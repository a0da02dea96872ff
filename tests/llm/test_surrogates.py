"""Tests for replacing PII with surrogates. All names, numbers and secrets are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest
import regex

from staycourse.llm import queries
from staycourse.llm.entities import GIVEN_NAMES
from staycourse.llm.surrogates import replace_personal_data
from tests.comparison import index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    read_stored_texts,
)

SAMPLES = {
    "email": "Kim.Lee7@mail.example.com",
    "email again": "kim.lee7@MAIL.example.com",
    "card": "4111111111111111",
    "card again": "4111-1111-1111-1111",
    "phone": "+1 (202) 555-0143",
    "phone again": "202.555.0143",
    "abroad": "+49 30 5550143",
    "ip": "192.0.2.17",
    "iban": "DE02 1203 0000 0000 2020 51",
    "social security": "078-05-1120",
    "secret": "0123456789abcdef0123456789abcdef01234567",
    "woman": "Anna Berger met Dr. Okafor. Then Ms Berger left, and Anna stayed.",
    "man": "Peter Berger-Lund",
    "cyrillic": "Ольга Смирнова и Иван Петров",
    "greek": "Νίκος Παππάς",
    "capitals": "Charlotte Berger signed as CHARLOTTE BERGER",
    "han": "张伟明@example.com",
    "hangul": "김민준@example.com",
    "arabic": "سميرة@example.com",
    "devanagari": "सुनीता@example.com",
    "armenian": "Dr Պետրոսյան",
    "unlisted script": "ᏣᎳᎩ@example.com",
    "token": "ghp_" + "MadeUp01" * 4,
    "ipv6": "2001:db8:85a3::8a2e:370:7334",
    "harmless": "sk-learn and std::vector at 12:30:45",
    "alone": "Anna is only a word here, as is Berger, in version 1.2.3.4.5 of 2024-01-15.",
}


def run_pii_replacement(spark, rows, key="made-up key", **options) -> dict[int, str]:
    result = index_by_key(
        replace_personal_data(frame(spark, rows), key, **options), ["doc_id"]
    )
    return {doc_id: row["text"] for doc_id, row in result.items()}


def shape(text: str) -> str:
    return regex.sub(
        r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", re.sub(r"\d", "9", text))
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    texts = run_pii_replacement(
        spark, [(n, f"[{text}]") for n, text in enumerate(SAMPLES.values())]
    )
    return {
        name: text[1:-1] for name, text in zip(SAMPLES, texts.values(), strict=True)
    }


def test_replaces_identifiers_and_preserves_format(new):
    for name in list(SAMPLES)[:11]:
        assert new[name] != SAMPLES[name]
        assert name == "ip" or shape(new[name]) == shape(SAMPLES[name])
    assert new["email"].endswith(".com") and new["abroad"].startswith("+49 ")
    assert ipaddress.IPv4Address(new["ip"]) and int(new["secret"], 16)


def test_check_digits_are_valid(new):
    luhn_terms = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(new["card"]))
    )
    assert (
        new["card"][0] == "4"
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )
    iban = new["iban"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def test_same_entity_gets_same_surrogate_across_formats(new):
    assert new["email"].lower() == new["email again"].lower()
    assert new["card"] == extract_digits(new["card again"])
    assert extract_digits(new["phone"]) == "1" + extract_digits(new["phone again"])


def test_names_preserve_gender_script_and_coreference(new):
    coreference_pattern = (
        r"(\w+) (\w+) met Dr\. (\w+)\. Then Ms \2 left, and \1 stayed\."
    )
    given_name, surname, other_surname = re.fullmatch(
        coreference_pattern, new["woman"]
    ).groups()
    assert (
        given_name in GIVEN_NAMES["latin", "female"]
        and shape(other_surname) == "Aaaaaa"
    )
    assert not {given_name, surname, other_surname} & {"Anna", "Berger", "Okafor"}
    [male_name] = re.fullmatch(rf"(\w+) {surname}-(?!Lund)\w+", new["man"]).groups()
    assert male_name in GIVEN_NAMES["latin", "male"]
    cyrillic_pattern = r"(\w+) [А-ЯЁ][а-яё]+ова и (\w+) [А-ЯЁ][а-яё]+ов"
    cyrillic_female, cyrillic_male = re.fullmatch(
        cyrillic_pattern, new["cyrillic"]
    ).groups()
    assert (
        cyrillic_female in GIVEN_NAMES["cyrillic", "female"]
        and cyrillic_male in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        regex.fullmatch(r"(\w+) \p{Greek}+", new["greek"])[1]
        in GIVEN_NAMES["greek", "male"]
    )
    assert new["alone"] == SAMPLES["alone"]


def test_uppercase_name_gets_uppercase_surrogate(new):
    name, signature = new["capitals"].split(" signed as ")
    assert signature == name.upper() and "BERGER" not in signature


@pytest.mark.parametrize(
    "script", ["han", "hangul", "arabic", "devanagari", "armenian"]
)
def test_replaces_letters_within_same_script(new, script):
    before, after = (
        regex.findall(rf"\p{{{script}}}", texts[script]) for texts in (SAMPLES, new)
    )
    assert len(after) == len(before) and after != before


def test_unsupported_script_falls_back_to_latin_letters(new):
    assert re.fullmatch(r"[A-Za-z]{3}@[a-z]{7}\.com", new["unlisted script"])


def test_access_tokens_and_ipv6_addresses_preserve_format(new):
    assert new["token"].startswith("ghp_") and "MadeUp" not in new["token"]
    assert shape(new["token"]) == shape(SAMPLES["token"])
    assert ipaddress.IPv6Address(new["ipv6"]) != ipaddress.IPv6Address(SAMPLES["ipv6"])
    assert new["harmless"] == SAMPLES["harmless"]


def test_surrogates_are_deterministic_per_key(spark, new, nothing_is_small):
    rows = [(5, SAMPLES["email"])]
    assert (
        run_pii_replacement(spark, rows)[5]
        == new["email"]
        != run_pii_replacement(spark, rows, "other key")[5]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    names = [c.upper() + v for c in "bcdfghjklmnp" for v in "aeiou"]
    texts = run_pii_replacement(
        spark, [(n, f"Mr {name}") for n, name in enumerate(names)], attempts=4
    )
    surrogates = {text.removeprefix("Mr ") for text in texts.values()}
    assert len(surrogates) == len(names) and not surrogates & set(names)
    assert {"tag" if s.startswith("<name-") else shape(s) for s in surrogates} == {
        "Aa",
        "tag",
    }


def test_edge_case_rows_are_unchanged_and_empty_input_returns_no_rows(spark):
    rows = [*make_edge_case_rows(), (1, "a." * 20_000), (2, "7" * 20_000)]
    assert run_pii_replacement(spark, rows) == get_canonical_texts(rows)
    assert run_pii_replacement(spark, []) == {}


def test_query_replaces_all_identifiers_and_preserves_other_text(spark, sample_dir):
    pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b(?:[\da-fA-F]{40}|\d{16})"
    result = index_by_key(
        queries.pseudonymised_documents(spark, sample_dir), ["doc_id"]
    )
    for doc_id, text in read_stored_texts(sample_dir).items():
        matches, output_text = re.findall(pattern, text), result[doc_id]["text"]
        assert len(matches) == result[doc_id]["n_replaced"] and not any(
            m in output_text for m in matches
        )
        assert re.split(pattern, output_text) == re.split(pattern, text)
