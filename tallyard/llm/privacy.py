"""PII detection and redaction: direct identifiers, and quasi-identifiers that could reveal them after masking.

Identifiers are matched by regex and are the protected entities. The disclosure risk of a term t for an
entity c is PMI(c; t) / IC(c), the fraction of the entity's information content that the term carries
(Sánchez and Batet, "C-sanitized", 2016). Both are estimated from document counts over the whole
corpus. A risk of 1 means that the term never appears without the entity.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    forall,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyard.llm.expressions import bind, find_all, indices
from tallyard.llm.frames import materialize_and_free_shuffle
from tallyard.operators.joins import skew_aware_join, bloom_filter_by_keys
from tallyard.sources.storage import stash

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for treating a term as a quasi-identifier of an entity.

    A term and an entity co-occur in any text that contains both, at any distance. They must co-occur in
    at least ``min_texts`` distinct texts, otherwise any rare word would be flagged. The term is replaced
    by its class when its disclosure risk reaches ``generalise_at``, and removed when it reaches ``remove_at``.
    """

    min_texts: int = 3
    generalise_at: float = 0.9
    remove_at: float = 1.0


@dataclass(frozen=True)
class _Identifier:
    pattern: str
    always_holds: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def has_valid_length_and_checksum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
        luhn_sum = aggregate(
            weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
        )
        return when(length(digits).between(14, 19), luhn_sum % 10 == 0).otherwise(False)

    return bind(_extract_digits(value), has_valid_length_and_checksum)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
IDENTIFIERS = {
    "email": _Identifier(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
        lower,
    ),
    "ip": _Identifier(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]++\.[0-9]",
        _is_ipv4_address,
        lower,
    ),
    "card": _Identifier(
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){13}",
        _is_card_number,
        _extract_digits,
    ),
    "phone": _Identifier(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}


def find_pii_spans(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and the PII ``spans`` to redact from its text.

    A span has ``start``, exclusive ``end`` (code points), ``kind`` and ``replacement``. Spans are sorted
    by start and then by kind: email, ip, card, phone, and ``term`` for a quasi-identifier. Spans of
    different kinds may overlap. Every occurrence of a quasi-identifier is flagged in texts that contain
    its entity, and a text without identifiers has no spans.

    Null text is treated as empty. IDs may be null or duplicated. Duplicate rows count towards the
    probabilities but not towards ``min_texts``. Other columns are ignored. Empty input returns no rows.
    """
    return _with_pii_spans(docs.select("doc_id", "text"), disclosure).select(
        "row.doc_id", "spans"
    )


def redact_pii(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Replace each span found by ``find_pii_spans`` in ``text``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's replacement. Null texts stay null.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    return (
        _with_pii_spans(docs, disclosure)
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def find_quasi_identifiers(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return ``terms``, a map from quasi-identifier to disclosure risk, for each document ``key`` that has any.

    A term that occurs only inside a text's identifiers is counted but not listed, as it is redacted with them.
    """
    num_docs = docs.count()
    pii_docs = stash(_extract_entities_and_terms(docs))

    def disclosure_risk(joint_count: Column) -> Column:
        # PMI(c; t) = IC(c) + log p(c | t)
        return 1 + try_divide(
            log(joint_count / col("with_term")), log(num_docs / col("with_entity"))
        )

    count_exprs = count("*").alias("with_entity"), count_distinct("text_hash").alias(
        "texts"
    )
    has_min_support = col("texts") >= disclosure.min_texts
    mentions = pii_docs.select(
        "row_no", "text_hash", explode("entities").alias("entity")
    )
    # An entity that occurs in every document has zero information content, so there is nothing to disclose.
    entities = (
        mentions.groupBy("entity")
        .agg(*count_exprs)
        .where(has_min_support & (col("with_entity") < num_docs))
    )
    frequent_mentions = stash(
        skew_aware_join(mentions, entities, ["entity"], "inner").select(
            "row_no", "entity", "with_entity"
        )
    )
    max_entity_counts = frequent_mentions.groupBy("row_no").agg(
        F.max("with_entity").alias("with_entity")
    )
    doc_terms = pii_docs.join(max_entity_counts, "row_no").select(
        "key", "row_no", "text_hash", "with_entity", inline("terms")
    )

    # Count these terms over all documents, using a Bloom filter to avoid shuffling the rest of the vocabulary.
    vocabulary = bloom_filter_by_keys(
        docs.select(explode(_extract_terms(col("text"))).alias("term")),
        doc_terms,
        ["term"],
    )
    term_counts = vocabulary.groupBy("term").agg(count("*").alias("with_term"))
    frequent_terms = skew_aware_join(
        doc_terms,
        term_counts.where(col("with_term") >= disclosure.min_texts),
        ["term"],
        "inner",
    )

    # Prune term-entity pairs that would miss the threshold even at maximum co-occurrence. A term that is pruned
    # for a text's most frequent entity can be pruned for its other entities too.
    can_meet_threshold = (
        disclosure_risk(least("with_entity", "with_term")) >= disclosure.generalise_at
    )
    candidates = stash(frequent_terms.where(can_meet_threshold).drop("with_entity"))
    cooccurrences = skew_aware_join(
        candidates, frequent_mentions, ["row_no"], "inner", condition=can_meet_threshold
    )
    risky_pairs = (
        cooccurrences.groupBy("entity", "with_entity", "term", "with_term")
        .agg(
            disclosure_risk(count("*")).alias("share"),
            count_distinct("text_hash").alias("texts"),
        )
        .where(has_min_support & (col("share") >= disclosure.generalise_at))
        .select("entity", "term", "share")
    )
    quasi_identifiers = skew_aware_join(
        cooccurrences.where("exposed"), risky_pairs, ["entity", "term"], "inner"
    )
    max_risks = quasi_identifiers.groupBy("key", "term").agg(
        F.max("share").alias("share")
    )
    return max_risks.groupBy("key").agg(
        map_from_entries(collect_list(struct("term", "share"))).alias("terms")
    )


def _document_key() -> Column:
    return xxhash64("doc_id", "text").alias("key")


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _find_identifiers(
    text: Column, map_match: Callable[[str, Column], Column]
) -> Column:
    """Return ``map_match(kind, match)`` for each valid identifier. Cheap prefilters skip the full search for most texts."""

    def find_by_kind(kind: str) -> Column:
        rule = IDENTIFIERS[kind]
        valid_matches = F.filter(
            find_all(text, lit(rule.pattern)),
            lambda match: rule.is_valid(match["value"]),
        )
        mapped_matches = transform(valid_matches, lambda match: map_match(kind, match))
        return when(text.rlike(rule.always_holds), mapped_matches).otherwise(array())

    return when(
        text.rlike("[0-9@]"), concat(*map(find_by_kind, IDENTIFIERS))
    ).otherwise(array())


def _extract_entities_and_terms(docs: DataFrame) -> DataFrame:
    """Return distinct ``entities`` and ``terms`` per row with identifiers. Terms outside identifiers are marked ``exposed``."""
    text = col("text")

    def build_mention(kind: str, match: Column) -> Column:
        entity = xxhash64(lit(kind), IDENTIFIERS[kind].canonical(match["value"]))
        mask_span = _build_span(kind, match, lit(" "))
        return struct(
            entity.alias("entity"),
            match["value"].alias("value"),
            mask_span.alias("span"),
        )

    def flag_terms(terms: Column, exposed: bool) -> Column:
        return transform(
            terms,
            lambda term: struct(term.alias("term"), lit(exposed).alias("exposed")),
        )

    def summarise(mentions: Column) -> Column:
        unmasked_terms = _extract_terms(
            bind(
                sort_array(mentions["span"]), lambda spans: _replace_spans(text, spans)
            )
        )
        terms = bind(
            array_except(
                _extract_terms(array_join(mentions["value"], " ")), unmasked_terms
            ),
            lambda masked_terms: concat(
                flag_terms(array_except(_extract_terms(text), masked_terms), True),
                flag_terms(array_intersect(_extract_terms(text), masked_terms), False),
            ),
        )
        summary = struct(
            array_distinct(mentions["entity"]).alias("entities"), terms.alias("terms")
        )
        return when(size(mentions) > 0, array(summary))

    summaries = inline(bind(_find_identifiers(text, build_mention), summarise))
    pii_docs = docs.select(
        _document_key(), xxhash64("text").alias("text_hash"), summaries
    )
    return pii_docs.withColumn("row_no", monotonically_increasing_id())


def _with_pii_spans(docs: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    text = col("row.text")
    risk_by_term = col("terms")

    def build_term_span(word: Column) -> Column:
        replacement = (
            when(risk_by_term[lower(word["value"])] >= disclosure.remove_at, "")
            .when(word["value"].rlike(r"\p{N}"), "[NUMBER]")
            .when(word["value"].rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        return _build_span("term", word, replacement)

    identifier_spans = _find_identifiers(
        text, lambda kind, match: _build_span(kind, match, lit(f"[{kind.upper()}]"))
    )
    term_matches = F.filter(
        find_all(text, lit(_TERM_PATTERN)),
        lambda word: risk_by_term[lower(word["value"])].isNotNull(),
    )
    term_spans = when(
        risk_by_term.isNotNull(), transform(term_matches, build_term_span)
    ).otherwise(array())
    quasi_identifiers = materialize_and_free_shuffle(
        find_quasi_identifiers(docs, disclosure)
    )
    joined = skew_aware_join(
        docs.select(_document_key(), struct("*").alias("row")),
        quasi_identifiers,
        ["key"],
    )
    return joined.select(
        "row", sort_array(concat(identifier_spans, term_spans)).alias("spans")
    )


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit([*IDENTIFIERS, "term"].index(kind)).alias("precedence"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans in the text, merging any that overlap.

    With starts and ends sorted separately, span n overlaps an earlier one if and only if it starts before end n - 1.
    """

    def rewrite(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, stop: Column) -> Column:
            return array_join(
                transform(indices(start, stop), lambda i: characters[i]), ""
            )

        def render_gap_and_replacement(span: Column, n: Column) -> Column:
            return when(
                span["start"] >= ends[n],
                concat(slice_text(ends[n], span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(spans, render_gap_and_replacement),
            slice_text(element_at(ends, -1), size(characters)),
        )

    ends = array_prepend(sort_array(spans["end"]), 0)
    return bind(
        struct(split(text, "").alias("characters"), ends.alias("ends")), rewrite
    )
