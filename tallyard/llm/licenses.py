"""Rule-based licence detection in a single pass, with no shuffle and only built-in Spark functions.

Each text is tokenized into words, and signatures are prefiltered by the keywords it contains. For
nested matches, such as "cc by" in "cc by nc", the inner match is suppressed unless it has a higher
priority. Signatures are embedded as a literal, so adding more does not add nodes to the query plan.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    from_json,
    greatest,
    inline_outer,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyard.llm.expressions import bind, find_all, prefix_scan
from tallyard.llm.license_signatures import SIGNATURES, Signature

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULES_SCHEMA = "array<struct<label string, keyword string, pattern string, priority int, confidence double, is_base boolean>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``detections``, sorted by position, for each input row.

    A detection has ``start`` and exclusive ``end`` word offsets, its signature's ``label``, ``priority``,
    ``confidence`` and ``is_base``, and a ``suppressed`` flag. For matches with the same span and priority,
    the earlier signature takes precedence. Words are runs of ASCII alphanumeric and non-ASCII
    characters, with A-Z lowercased.

    Null or empty text has no words and no detections. Rows are processed independently, so ids may be
    null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    whole_word_rules = [
        rule._replace(pattern=f"(?<![^ ])(?:{rule.pattern}) ")._asdict()
        for rule in signatures
    ]
    rules = from_json(lit(json.dumps(whole_word_rules)), _RULES_SCHEMA)
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in signatures}))), " ")
    num_priorities = max(rule.priority for rule in signatures) + 1

    def scan_words(words: Column) -> Column:
        def detect_licenses(found_keywords: Column) -> Column:
            candidate_rules = F.filter(
                rules, lambda rule: array_contains(found_keywords, rule["keyword"])
            )
            matches = bind(
                concat(array_join(words, " "), lit(" ")),
                lambda text: _find_matches(text, candidate_rules),
            )
            return when(
                size(found_keywords) > 0,
                _suppress_nested_matches(matches, num_priorities),
            ).otherwise(array())

        detections = bind(array_intersect(words, keywords), detect_licenses)
        return array(
            struct(
                size(words).cast("bigint").alias("n_words"),
                detections.alias("detections"),
            )
        )

    lower_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return docs.select(
        "doc_id",
        inline_outer(
            bind(array_remove(split(lower_text, _SEPARATOR_PATTERN), ""), scan_words)
        ),
    )


def _find_matches(text: Column, rules: Column) -> Column:
    """Return all matches, sorted so that each precedes any match it could suppress.

    Every word in ``text`` must be followed by a space.
    """

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" "), lit("")))

    def match_rule(rule: Column, rule_index: Column) -> Column:
        def with_sort_key(match: Column) -> Column:
            sort_key = array(
                match["start"], -match["end"], -rule["priority"], rule_index
            )
            span_fields = (match[bound].alias(bound) for bound in ("start", "end"))
            rule_fields = (
                rule[field].alias(field)
                for field in ("label", "priority", "confidence", "is_base")
            )
            return struct(
                sort_key.alias("order"),
                struct(*span_fields, *rule_fields).alias("match"),
            )

        return transform(find_all(text, rule["pattern"], count_words), with_sort_key)

    return sort_array(flatten(transform(rules, match_rule)))["match"]


def _suppress_nested_matches(matches: Column, num_priorities: int) -> Column:
    """Flag a match as suppressed if it is contained in an earlier match of equal or higher priority."""

    def resolve_nesting(sorted_matches: Column) -> Column:
        def running_max_end(priority: Column) -> Column:
            ends = transform(
                sorted_matches,
                lambda match: when(
                    match["priority"] >= priority, match["end"]
                ).otherwise(0),
            )
            return prefix_scan(ends, greatest)

        def flag_suppressed(max_ends: Column) -> Column:
            return transform(
                sorted_matches,
                lambda match, i: match.withField(
                    "suppressed", max_ends[match["priority"]][i] >= match["end"]
                ),
            )

        return bind(
            transform(sequence(lit(0), lit(num_priorities - 1)), running_max_end),
            flag_suppressed,
        )

    return bind(matches, resolve_nesting)
