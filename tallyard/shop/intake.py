"""Input validation for the streaming jobs, and dead letters for invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    nullif,
    substring_index,
    when,
)

from tallyard.functions.numbers import to_money
from tallyard.functions.rows import first_matching_label, unpivot_values
from tallyard.operators.parsing import filter_without_reparsing
from tallyard.shop.events import decode_records, has_status, is_topic
from tallyard.shop.fraud import CHECKED_FIELDS, CHECKED_STATUSES
from tallyard.shop.reports import BEHAVIOR_FIELDS, STOCK_FIELDS
from tallyard.sources.log import StartPosition

DEAD_LETTER_SCHEMA = (
    "consumer_group string, source_topic string, source_partition int, source_offset bigint, "
    "failed_at timestamp, error_kind string, error string, original_message string"
)


@dataclass(frozen=True)
class FieldRequirement:
    """Required fields for a topic's events, optionally limited to certain statuses."""

    topic: str
    fields: Sequence[str]
    statuses: Sequence[str] = ()

    def unmet(self) -> list[Column]:
        """Return one column per field: its name if missing from the decoded record, otherwise null.

        An order total that overflows the money type is treated as missing.
        """
        applies = (
            is_topic(self.topic) & has_status(*self.statuses)
            if self.statuses
            else is_topic(self.topic)
        )
        values = {
            name: to_money(name) if name == "order_total" else col(name)
            for name in self.fields
        }
        return [when(applies & value.isNull(), name) for name, value in values.items()]


@dataclass(frozen=True)
class InputSpec:
    """A job's name, field requirements and starting log position for its first run."""

    job: str
    needs: Sequence[FieldRequirement]
    start: StartPosition = "earliest"

    @property
    def topics(self) -> list[str]:
        """The topics that the job reads."""
        return list(dict.fromkeys(req.topic for req in self.needs))

    def error(self) -> Column:
        """Return the validation error for a decoded record from the job's topics, or null if it is valid."""
        parse_error = first_matching_label(
            {
                "Processing error: the record has no value": col("msg_value").isNull(),
                "Deserialization error: the value is not UTF-8 JSON": ~col("is_json"),
                "Processing error: the value is not a JSON object": ~col("readable"),
            }
        )
        missing_fields = nullif(
            concat_ws(", ", *[name for req in self.needs for name in req.unmet()]),
            lit(""),
        )
        return coalesce(
            parse_error,
            concat(lit("Processing error: missing or mistyped "), missing_fields),
        )

    def accepted(self, records: DataFrame) -> DataFrame:
        """Decode the job's records and return the valid ones. The rest are its dead letters."""
        decoded = decode_for_jobs(records.where(is_topic(*self.topics)), [self])
        return filter_without_reparsing(decoded, self.error().isNull())


ANALYTICS = InputSpec(
    "analytics",
    (
        FieldRequirement("behavior", BEHAVIOR_FIELDS),
        FieldRequirement("orders", ("status", "order_total")),
    ),
)
INVENTORY = InputSpec("inventory", (FieldRequirement("orders", STOCK_FIELDS),))

# Fraud starts from the latest offset because alerts for payments that predate the job are not useful.
_PAYMENT_REQUIREMENTS = (
    FieldRequirement("payments", ("status",)),
    FieldRequirement("payments", CHECKED_FIELDS, CHECKED_STATUSES),
)
FRAUD = InputSpec(
    "fraud",
    (*_PAYMENT_REQUIREMENTS, FieldRequirement("orders", ("status",))),
    start="latest",
)
FRAUD_ALERTS = InputSpec("fraud", _PAYMENT_REQUIREMENTS, start="latest")

INPUT_SPECS = (ANALYTICS, FRAUD, INVENTORY)


def decode_for_jobs(records: DataFrame, specs: Sequence[InputSpec]) -> DataFrame:
    """Decode log records once, extracting every field required by any of the jobs."""
    fields_by_topic: dict[str, list[str]] = {}
    for req in (req for spec in specs for req in spec.needs):
        fields_by_topic.setdefault(req.topic, []).extend(req.fields)
    return decode_records(records, fields_by_topic)


def dead_letters(
    decoded: DataFrame, specs: Sequence[InputSpec] = INPUT_SPECS
) -> DataFrame:
    """Build a dead letter for each job and decoded record that fails that job's validation.

    Each includes the source topic, partition, offset and original message, so the record can be
    corrected and replayed. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    errors = {spec.job: when(is_topic(*spec.topics), spec.error()) for spec in specs}
    message_text = nullif(make_valid_utf8(col("msg_value").cast("string")), lit(""))
    return (
        decoded.select("*", unpivot_values(errors, "consumer_group", "error"))
        .where(col("error").isNotNull())
        .select(
            "consumer_group",
            col("topic").alias("source_topic"),
            col("partition_no").alias("source_partition"),
            col("msg_offset").alias("source_offset"),
            col("arrived_at").alias("failed_at"),
            substring_index("error", ":", 1).alias("error_kind"),
            "error",
            coalesce(message_text, lit("empty")).alias("original_message"),
        )
    )


def summarize_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Count dead letters by job, topic and error, with the first and last failure times."""
    return dead_letters_df.groupBy("consumer_group", "source_topic", "error").agg(
        count("*").alias("records"),
        F.min("failed_at").alias("first_seen"),
        F.max("failed_at").alias("last_seen"),
    )
