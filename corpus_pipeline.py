"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and returns a DataFrame with the columns of the
``documents`` table, except the last, which returns packed token chunks. Extra columns are dropped.
Every stage returns empty output for empty input.

    spark-submit corpus_pipeline.py DATA RESULT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyard.llm import mixing, packing, privacy, ranker, simhash
from tallyard.llm.frames import materialize_and_free_shuffle
from tallyard.llm.tables import COLUMNS, read_corpus_table
from tallyard.llm.tokens import default_tokenizer_path, tokenize_and_chunk
from tallyard.session import build_session
from tallyard.sources.storage import stash

DOCUMENT_COLUMNS = list(COLUMNS["documents"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Null text is treated as empty."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(
        ~ranker.is_held_out()
    )
    model, _ = ranker.rank_quality(docs, train_labels)
    return model.keep(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the words that reveal it, then recompute ``n_chars``. Null text stays null."""
    return privacy.redact_pii(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample without replacement that balances source, language and topic. Null is a category."""
    annotated_docs = stash(mixing.with_tokens_and_topic(docs.select(DOCUMENT_COLUMNS)))
    return mixing.drawn(mixing.mix(annotated_docs)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk, with its token ids, to a sequence of at most 2048 tokens."""
    chunks = tokenize_and_chunk(docs, default_tokenizer_path())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_and_free_shuffle(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), options.data)
    ).write.parquet(options.result)
