"""Date-partitioned JSON archive of the league topics, and the raw document tables loaded from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    lower,
    make_date,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.documents import JsonPath
from tallyard.functions.numbers import total
from tallyard.functions.times import utc_date
from tallyard.operators.parsing import with_parsed_json
from tallyard.operators.unions import union_all
from tallyard.session import setting
from tallyard.sources.json_files import stream_documents
from tallyard.sources.log import LOG_SCHEMA, Log
from tallyard.sources.storage import has_glob_match, make_folder
from tallyard.sources.tables import Table, evenly_sized
from tallyard.streaming.schedule import Schedule, QueryStarter, checkpoint_path

DOCUMENT_TYPES = ("matches", "standings")
FLUSH_SECONDS = 30

_DATE_PARTS = ("year", "month", "day")

# Shredding variants into typed Parquet columns would widen a field's integers to decimals
# across a whole file if any document in it has a fractional value for that field.
NO_VARIANT_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}


def document_type() -> Column:
    """Derive a record's document type from its topic name."""
    return when(lower("topic").contains("match"), "matches").otherwise("standings")


class Archive:
    """JSON Lines archive stored under ``root/raw/DOC_TYPE/year=YYYY/month=MM/day=DD``.

    Spark's file sink names the files and commits them to its log once a batch completes, so files
    are never overwritten and a failed or retried batch cannot lose or duplicate documents.
    Records that are not valid JSON go to a separate dead-letter table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.skipped = Table(spark, f"{root}/skipped", LOG_SCHEMA)

    def starts(self, log: Log) -> list[QueryStarter]:
        """Return the query starters that a schedule runs to archive a log."""
        records = with_parsed_json(log.stream(), "msg_value", "document")
        return [
            *[
                partial(self._start_kind, records, doc_type)
                for doc_type in DOCUMENT_TYPES
            ],
            partial(self._start_skipped, records),
        ]

    def folders(self) -> DataFrame:
        """Count archived documents and skipped records per document type and date partition."""
        entries = self.skipped.read().select(
            document_type(), utc_date("arrived_at"), lit(False)
        )
        for doc_type in DOCUMENT_TYPES:
            if has_glob_match(self.spark, f"{self.root}/raw/{doc_type}", "year=*"):
                lines = self.spark.read.text(f"{self.root}/raw/{doc_type}")
                entries = entries.union(
                    lines.select(lit(doc_type), make_date(*_DATE_PARTS), lit(True))
                )
        partition_path = format_string(
            "raw/%s/year=%s/month=%s/day=%s", "kind", *_date_parts(col("archive_date"))
        )
        return (
            entries.toDF("kind", "archive_date", "is_written")
            .groupBy("kind", "archive_date")
            .agg(
                count_if("is_written").alias("documents"),
                count_if(~col("is_written")).alias("skipped"),
            )
            .select(partition_path.alias("folder"), "*")
        )

    def _start_kind(
        self, records: DataFrame, doc_type: str, schedule: Schedule
    ) -> StreamingQuery:
        # Raw line breaks in valid JSON are only whitespace, so replacing them with spaces is safe.
        json_line = regexp_replace(col("msg_value").cast("string"), r"[\r\n]", " ")
        documents = (
            records.where((document_type() == doc_type) & col("document").isNotNull())
            .select(json_line.alias("value"), *_date_parts(utc_date("arrived_at")))
            .hint("rebalance", *_DATE_PARTS)
        )
        writer = schedule.writer(
            documents, checkpoint_path(self.root, f"archive_{doc_type}"), FLUSH_SECONDS
        )
        # Each date needs its own file, so coalescing small partitions would only reduce write parallelism.
        with setting(
            self.spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            return (
                writer.partitionBy(*_DATE_PARTS)
                .format("text")
                .start(f"{self.root}/raw/{doc_type}")
            )

    def _start_skipped(self, records: DataFrame, schedule: Schedule) -> StreamingQuery:
        malformed_df = evenly_sized(
            records.where(col("document").isNull()).drop("document")
        )
        checkpoint = checkpoint_path(self.root, "archive_skipped")
        return schedule.start_uncached(
            malformed_df, self.skipped.append, checkpoint, FLUSH_SECONDS
        )


class RawDocumentTables:
    """The ``raw_matches`` and ``raw_standings`` tables, each with a single variant column, ``raw_data``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {
            doc_type: Table(
                spark,
                f"{root}/raw_{doc_type}",
                "raw_data variant",
                options=NO_VARIANT_SHREDDING_CONF,
            )
            for doc_type in DOCUMENT_TYPES
        }

    def starts(self, archive_root: str) -> list[QueryStarter]:
        """Return the query starters that a schedule runs to load an archive. Checkpoints track processed files."""
        return [
            partial(self._start_kind, f"{archive_root}/raw/{doc_type}", doc_type)
            for doc_type in DOCUMENT_TYPES
        ]

    def contents(self) -> DataFrame:
        """Summarize documents, distinct matches, team rows and latest ingestion per document type and competition."""
        document = JsonPath("raw_data")
        fields = document.fields(
            {
                "competition_code": ("competition_code", "string"),
                "match_id": ("id", "bigint"),
                "ingested_at": ("ingestion_timestamp", "timestamp"),
            }
        )
        return (
            union_all(
                table.read().withColumn("kind", lit(doc_type))
                for doc_type, table in self.tables.items()
            )
            .select("kind", *fields, document["table"].length().alias("teams"))
            .groupBy("kind", "competition_code")
            .agg(
                count("*").alias("documents"),
                count_distinct("match_id").alias("match_ids"),
                total("teams").alias("team_rows"),
                F.max("ingested_at").alias("last_ingested"),
            )
        )

    def _start_kind(
        self, source_dir: str, doc_type: str, schedule: Schedule
    ) -> StreamingQuery:
        make_folder(self.spark, source_dir)
        documents = evenly_sized(stream_documents(self.spark, source_dir))
        checkpoint = checkpoint_path(self.root, f"load_{doc_type}")
        return schedule.start_uncached(
            documents, self.tables[doc_type].append, checkpoint, FLUSH_SECONDS
        )


def _date_parts(date_col: Column) -> list[Column]:
    """Split a date into zero-padded year, month and day string columns."""
    return [
        split(date_col.cast("string"), "-")[index].alias(name)
        for index, name in enumerate(_DATE_PARTS)
    ]
