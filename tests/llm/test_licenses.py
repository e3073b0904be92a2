"""Tests for license scanning against a brute-force match of every signature on every text."""

import random
import re

import pyarrow as pa

from tallyard.llm import queries
from tallyard.llm.license_signatures import SIGNATURES
from tallyard.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan


def example(pattern, rng):
    """Generate random text matching a signature pattern by expanding its groups, innermost first."""

    def expand_group(group):
        return (
            "" if group[2] and rng.random() < 0.5 else rng.choice(group[1].split("|"))
        )

    text = (
        pattern.replace("[^ ]+", "word").replace("{0,12}?", "?").replace("(?<=", "(?:")
    )
    text = re.sub(
        r"\[(\w+)\]", lambda char_class: f"(?:{'|'.join(char_class[1])})", text
    )
    text = "(?:" + re.sub(r"([\w ])\?", r"(?:\1)?", text) + ")"
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", expand_group, text)
    return text


def reference_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    normalized = " ".join(words)
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            -normalized.count(" ", 0, match.end()) - 1,
            -rule.priority,
            rule_id,
        )
        for rule_id, rule in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )
    return len(words), [
        (
            start,
            -end,
            SIGNATURES[rule_id].label,
            any(other[1] <= end and other[2] <= rank for other in matches[:index]),
        )
        for index, (start, end, rank, rule_id) in enumerate(matches)
    ]


def test_signature_matches_contain_keyword():
    rng = random.Random(1)
    assert len(SIGNATURES) > 250
    for rule in SIGNATURES:
        for text in (example(rule.pattern, rng) for _ in range(40)):
            assert re.search(rule.pattern, text) and rule.keyword in text.split(), (
                rule,
                text,
            )


def test_prefilter_has_no_false_negatives_and_nested_matches_are_suppressed(spark):
    rng = random.Random(2)
    phrases = [example(rule.pattern, rng) for rule in SIGNATURES]
    mixed_texts = [
        rng.choice([", ", "\n", "é ", " x "]).join(rng.choices(phrases, k=6))
        for _ in range(100)
    ]
    rows = [
        *enumerate([*phrases, *mixed_texts, "CC BY-NC; " * 300]),
        *make_edge_case_rows(),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    actual = [
        (
            doc_id,
            n_words,
            [
                (match["start"], match["end"], match["label"], match["suppressed"])
                for match in detections
            ],
        )
        for doc_id, n_words, detections in collect_rows(scanned_df)
    ]
    assert_same_rows(actual, [(doc_id, *reference_scan(text)) for doc_id, text in rows])


def test_license_labels_match_hand_computed_values(spark, data):
    expected = {
        "Under CC BY-NC-SA 4.0, or the MIT\nlicense.": (
            11,
            2,
            1,
            9,
            "cc-by,mit",
            "cc-by,cc-by-nc-sa,mit",
            0.9,
        ),
        "GNU Lesser General Public License v2.1 or later": (
            9,
            0,
            None,
            None,
            "",
            "lgpl-2.1-or-later",
            0.9,
        ),
        "© All rights reserved": (4, 0, None, None, "", "all-rights-reserved", 0.5),
        "mit licenses, submit license, ÉCC by, MİT license": (
            8,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        None: (0, 0, None, None, "", "", 0.0),
    }
    data.land(
        "documents", pa.table({"doc_id": range(len(expected)), "text": list(expected)})
    )
    report_df = queries.license_labels(spark, data.path)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(report_df))
    assert_same_rows(
        collect_rows(report_df),
        [(doc_id, *row) for doc_id, row in enumerate(expected.values())],
    )
