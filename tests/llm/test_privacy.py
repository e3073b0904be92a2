"""Tests for PII detection against reference regexes, and for redaction. All personal data is synthetic."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from tallyard.llm import queries
from tallyard.llm.privacy import (
    DisclosureConfig,
    find_pii_spans,
    find_quasi_identifiers,
    redact_pii,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (index % 2 + 1), 10))
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_regexes(spark, data):
    rng = random.Random(4)
    parts = [
        "a@b.example",
        "_x",
        "@",
        ".",
        "1",
        "0255",
        "256",
        "10.0.0.1",
        " ",
        "-",
        "+1",
        " (555) ",
        "010-0199",
        "😀",
    ]
    parts += ["4111 1111 1111 1111", "+4111111111111111", "+1 (555) 010-0199", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4@x.example",
        "7" * 3000,
        "x@y.example " * 3000,
    ]
    data.land("documents", pa.table({"doc_id": range(len(texts)), "text": texts}))

    def summarize_spans(spans):
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_RULES]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    expected = [
        (doc_id, *summarize_spans(reference_spans(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert all(sum(row[index] for row in expected) > 20 for index in range(1, 5))
    assert_same_rows(
        collect_rows(queries.personal_data(spark, data.path).drop("spans")), expected
    )


@pytest.fixture(scope="module")
def letters():
    """Return rows where Quorvex always co-occurs with one email address, Tavlin mostly does, and filler is common."""
    mentions = [
        f"{verb} to Quorvex in Tavlin at QV@mail.example now"
        for verb in ("write", "talk", "go", "run")
    ]
    duplicates = ["write to Zembla at zb@mail.example now"] * 4
    return list(
        enumerate(
            [
                *mentions,
                *duplicates,
                "go to Tavlin now",
                *["write talk go run to in at now"] * 191,
            ]
        )
    )


def test_disclosure_score_is_pmi_over_information_content(spark, letters):
    scores = collect_rows(find_quasi_identifiers(documents(spark, letters)), "terms")
    tavlin_score = math.log((4 / 200) / (4 / 200 * 5 / 200)) / -math.log(4 / 200)
    assert [dict(terms) for (terms,) in scores] == [
        {"quorvex": 1.0, "tavlin": pytest.approx(tavlin_score)}
    ] * 4


def test_quasi_identifiers_are_removed_or_generalized_only_when_entity_is_present(
    spark, letters, many_partitions
):
    redacted_df = redact_pii(documents(spark, letters))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(redacted_df))
    texts = dict(collect_rows(redacted_df, "doc_id", "text"))
    assert texts[0] == "write to  in [NAME] at [EMAIL] now"
    assert texts[4] == "write to Zembla at [EMAIL] now"
    assert all(texts[doc_id] == text for doc_id, text in letters[8:])


@pytest.mark.parametrize("gap", ["\n", "  \t "])
def test_terms_are_split_on_any_whitespace(spark, gap):
    texts = [
        f"{n} Before Left to qv@mail.example at Right After".replace(" ", gap)
        for n in range(3)
    ]
    scores_df = find_quasi_identifiers(
        documents(spark, enumerate([*texts, *["to at"] * 20]))
    )
    assert [set(dict(terms)) for (terms,) in collect_rows(scores_df, "terms")] == [
        {"before", "left", "right", "after"}
    ] * 3


def test_name_is_removed_regardless_of_distance_from_entity(spark):
    # The names, addresses and card number are synthetic.
    filler = "and so on " * 20
    cases = [
        ("Quorvex", "qv@mail.example", "[EMAIL]", f"{{}} {n} {filler * (n >= 3)}{{}}")
        for n in range(10)
    ]
    cases += [
        ("Tavlin", "4111 1111 1111 1111", "[CARD]", f"{{}} {n} and 42 on {{}}")
        for n in range(3)
    ]
    cases += [
        (
            "Zembla" * (n == 0),
            "zembla@mail.example",
            "[EMAIL]",
            f"{{}} {n} {filler}{{}}",
        )
        for n in range(3)
    ]
    non_pii_texts = [f"{n % 10} and so on 42" for n in range(200)]
    texts = [
        template.format(name, identifier) for name, identifier, _, template in cases
    ]
    expected = [template.format("", mask) for _, _, mask, template in cases]
    redacted_df = redact_pii(documents(spark, enumerate(texts + non_pii_texts)))
    assert_same_rows(
        collect_rows(redacted_df, "doc_id", "text"),
        list(enumerate(expected + non_pii_texts)),
    )


def test_redaction_handles_edge_cases_overlapping_spans_and_long_inputs(spark):
    expected = {
        "😀 1.2.3.4@x.example, +1 (555) 010-0199 é4111-1111-1111-1111": "😀 [EMAIL], [PHONE] é[CARD]",
        "10.0.0.1": "[IP]",
        "é 10.0.0.2" * 20_000: "é [IP]" * 20_000,
    }
    non_pii_rows = [
        *make_edge_case_rows(),
        (1, "1 " * 300_000),
        (2, "a" * 500_000 + "@"),
        (3, "9" * 500_000 + ".1.1"),
    ]
    docs_df = documents(spark, [*non_pii_rows, *((None, text) for text in expected)])
    redacted_df = redact_pii(docs_df, DisclosureConfig(min_texts=2))
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(redacted_df, "doc_id", "text"),
        [*non_pii_rows, *((None, text) for text in expected.values())],
    )


def test_empty_input(spark):
    assert find_pii_spans(documents(spark, [])).count() == 0
