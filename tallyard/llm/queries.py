"""Queries that run each corpus operator on a full table in a data directory and flatten the result.

These are reports for audits and comparisons. Call the operators directly to get texts, spans or token IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyard.llm import (
    extraction,
    licenses,
    likelihood,
    mixing,
    packing,
    privacy,
    ranker,
    repeats,
    simhash,
    vectors,
)
from tallyard.llm.tables import read_corpus_table
from tallyard.llm.tokens import default_tokenizer_path, tokenize_and_chunk
from tallyard.sources.storage import stash


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    settings: simhash.SimHashConfig = simhash.SimHashConfig(),
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), settings
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_length: int = 200
) -> DataFrame:
    """Count the bytes and spans that substring deduplication removes from each document, and hash the remaining bytes."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    training: ranker.TrainingConfig = ranker.TrainingConfig(),
) -> DataFrame:
    """Return each document's quality score and predicted label. A third of the IDs are held out from training."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~ranker.is_held_out())
    _, scores = ranker.rank_quality(
        read_corpus_table(spark, data_dir, "documents"), labels, training
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        ranker.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data(
    spark: SparkSession,
    data_dir: str,
    disclosure: privacy.DisclosureConfig = privacy.DisclosureConfig(),
) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of their spans, and all PII spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pii_spans = privacy.find_pii_spans(
        read_corpus_table(spark, data_dir, "documents"), disclosure
    )
    return pii_spans.select(
        "doc_id",
        *(
            _count(filter_spans(kind)).alias(f"n_{kind}")
            for kind in privacy.IDENTIFIERS
        ),
        sha2(format_spans(filter_spans(*privacy.IDENTIFIERS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, token_budget: float | None = None, seed: int = 0
) -> DataFrame:
    """Return each document's sampling rate and random draw in a mix that balances sources, languages and topics."""
    enriched = mixing.with_tokens_and_topic(
        read_corpus_table(spark, data_dir, "documents")
    )
    metadata = stash(enriched.select("doc_id", "source", "lang", "topic", "n_tokens"))
    return mixing.mix(metadata, token_budget=token_budget, seed=seed)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer_path(), max_tokens
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens
    )


def embedding_groups(
    spark: SparkSession,
    data_dir: str,
    settings: vectors.RandomProjectionConfig = vectors.RandomProjectionConfig(),
) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the representative to keep."""
    return vectors.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), settings
    )


def quality_rules(
    spark: SparkSession,
    data_dir: str,
    rules: likelihood.QualityRules = likelihood.QualityRules(),
) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the trusted corpus."""
    trusted_labels = read_corpus_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~ranker.is_held_out()
    )
    return likelihood.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), trusted_labels, rules
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest confidence, and first and last base phrase positions."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    reported_detections = F.filter(
        "detections", lambda detection: detection["is_base"] | ~detection["suppressed"]
    )
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _count(base_detections).alias("n_base"),
        array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(reported_detections).alias("labels"),
        coalesce(array_max(reported_detections["confidence"]), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")
