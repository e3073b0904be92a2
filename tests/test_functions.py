"""Edge case tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

import csv
import datetime
import io
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, isnotnull, struct, transform

from tallyard.functions import times
from tallyard.functions.csv_fields import parse_field, split_record, unquote
from tallyard.functions.documents import JsonPath
from tallyard.functions.numbers import rounded_ratio
from tallyard.functions.text import format_rupees, strip_whitespace, title_case
from tallyard.operators.parsing import with_json_fields, with_parsed_json
from tests.building import at
from tests.comparing import collect_rows


def evaluate_expression(spark, inputs, expression, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {sql_type}")
    return dict(collect_rows(df.select("value", expression.alias("result"))))


def evaluate_json_cast(spark, texts, sql_type):
    parsed_df = with_parsed_json(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        "document",
    )
    return dict(
        collect_rows(parsed_df.select("text", JsonPath("document").typed(sql_type)))
    )


def test_json_parsing_requires_single_complete_utf8_value(spark):
    valid = [
        b'{"a": 1}',
        b' {"a": {"b": []}}\n',
        b"null",
        b"42",
        b'"ping"',
        b"[1]",
        '"é"'.encode(),
    ]
    invalid = [None, b"", b" ", b'{"a": 1', b'{"a": 1} x', b'{"a": 1}{"a": 2}']
    invalid += [b"{},{}", b"{}]", b'"\xff"', b"{'a': 1}"]
    df = spark.createDataFrame([(value,) for value in valid + invalid], "value binary")
    parsed_df = with_parsed_json(df, "value", "document").where("document is not null")
    assert [value for (value,) in collect_rows(parsed_df, "value")] == valid


def test_json_values_are_not_coerced_between_types(spark):
    texts = [
        '"7"',
        "7",
        "2.7",
        "2.0",
        "1e2",
        "true",
        "null",
        "[7]",
        '{"a": 7}',
        "3000000000",
    ]
    expected = {
        "string": {'"7"': "7"},
        "int": {"7": 7},
        "bigint": {"7": 7, "3000000000": 3_000_000_000},
        "double": {"7": 7.0, "2.7": 2.7, "2.0": 2.0, "1e2": 100.0, "3000000000": 3e9},
    }
    for sql_type, values in expected.items():
        assert (
            evaluate_json_cast(spark, texts, sql_type) == dict.fromkeys(texts) | values
        )


def test_json_timestamps_require_timezone(spark):
    expected = {
        '"2025-03-10T00:00:01.000002Z"': at(1.000002),
        '"2025-03-10T05:30:00+05:30"': at(0),
        '"2025-03-09T23:00:00-0100"': at(0),
        '"2025-03-10T00:01Z"': at(60),
        **dict.fromkeys(
            [
                '"2025-03-10T00:00:00"',
                '"2025-03-10"',
                '"2025-02-30T00:00:00Z"',
                '"soon"',
                '""',
                "17",
            ]
        ),
    }
    assert evaluate_json_cast(spark, expected, "timestamp") == expected


def test_fast_json_parser_matches_strict_parser(spark):
    rng = random.Random(4)
    values = [
        *[
            '"x"',
            '""',
            '"7"',
            '"true"',
            '"{a"',
            '"a}"',
            '"NaN"',
            '"\\u00e9\\n"',
            '"\\q"',
            '"a\tb"',
            "'x'",
        ],
        *[
            "7",
            "-0",
            "07",
            "2.0",
            "2.5",
            "1e2",
            "1e400",
            "3000000000",
            "9" * 30,
            "NaN",
            "+1",
            ".5",
        ],
        *[
            "true",
            "null",
            "[]",
            '["x"]',
            "{}",
            '{"int": 1}',
            '"2025-03-10T00:00:00Z"',
            '"2025-03-10"',
        ],
    ]
    field_specs = {
        sql_type: (sql_type, sql_type)
        for sql_type in ("string", "int", "bigint", "double", "timestamp")
    }
    rows = []
    for _ in range(6000):
        names = rng.sample(
            [*field_specs, "String", "_fault", "other"], rng.randrange(4)
        )
        payload = bytearray(
            (
                "{"
                + ", ".join(f'"{name}": {rng.choice(values)}' for name in names)
                + "}"
            ).encode()
        )
        if rng.random() < 0.3:
            payload.insert(
                rng.randint(0, len(payload)), rng.choice(b'{}[],:" \\x\0\xff')
            )
        rows.append((bytes(payload),))
    df = spark.createDataFrame([*rows, (None,), (b"",), (b"null",)], "value binary")
    document = JsonPath("document")
    flags = [
        isnotnull("document").alias("is_json"),
        document.is_object().alias("readable"),
    ]
    strict_df = with_parsed_json(df, "value", "document").select(
        "value", *flags, *document.fields(field_specs)
    )
    assert collect_rows(with_json_fields(df, "value", field_specs)) == collect_rows(
        strict_df
    )


def test_ratios_round_half_away_from_zero_exactly(spark):
    rng = random.Random(2)
    cases = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("5.35"), 2),
        (Decimal("-0.01"), 3),
    ]
    for _ in range(300):
        cases.append(
            (Decimal(rng.randint(-(10**12), 10**12)) / 100, rng.choice([2, 7, 8, 40]))
        )
    df = spark.createDataFrame(
        [*cases, (Decimal(1), 0), (Decimal(1), -2)], "top decimal(28,2), bottom bigint"
    )
    expected = [
        float((dividend / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for dividend, divisor in cases
    ]
    assert [
        value for (value,) in collect_rows(df.select(rounded_ratio("top", "bottom", 2)))
    ] == [*expected, None, None]


def test_timestamps_truncate_in_utc_including_before_epoch(spark):
    pre_epoch = datetime.datetime(1969, 12, 31, 23, 59, 55, 500000, datetime.UTC)
    parts = struct(
        times.window_start("value", 10).cast("bigint"),
        times.utc_date("value"),
        times.format_utc_time("value"),
    ).cast("string")
    assert evaluate_expression(
        spark, [pre_epoch, at(9.999999), None], parts, "timestamp"
    ) == {
        pre_epoch: "{-10, 1969-12-31, 23:59:55}",
        at(9.999999): "{1741564800, 2025-03-10, 00:00:09}",
        None: "{null, null, null}",
    }


def test_text_normalization_and_formatting(spark):
    titles = {
        " ON HOLD": "On Hold",
        "ready_to-ship": "Ready_to-ship",
        "done\t ": "Done\t",
        None: None,
    }
    assert evaluate_expression(spark, titles, title_case("value")) == titles
    stripped = {"\t A  B  \n": "A  B", "   ": ""}
    assert evaluate_expression(spark, stripped, strip_whitespace("value")) == stripped
    amounts = {61234.5: "Rs.61,234", 61235.5: "Rs.61,236", 1234567.51: "Rs.1,234,568"}
    assert (
        evaluate_expression(spark, amounts, format_rupees("value"), "double") == amounts
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\\r\n\0￿😀', k=size)) for size in (0, 1, 5, 9)]
        for _ in range(200)
    ]
    records.append(['say "hi", ' * 20_000, ""])

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {to_csv_record(fields): fields for fields in records}
    assert (
        evaluate_expression(spark, expected, transform(split_record("value"), unquote))
        == expected
    )


def test_unparseable_csv_fields_are_null(spark):
    cases = {
        "date": {
            "2024-02-29": datetime.date(2024, 2, 29),
            **dict.fromkeys(["202", "2023-02-29", "2024-2-1", "2024"]),
        },
        "timestamp": {
            "2025-03-10 00:00:05": at(5),
            **dict.fromkeys(["2025-03-10", "2025-03-10 00:00:05.5", ""]),
        },
        "int": {"-4": -4, **dict.fromkeys(["4.5", "n/a", "99999999999"])},
        "double": {"-1.5": -1.5, **dict.fromkeys(["NaN", "1d", "1.2.3"])},
        "string": {" 007 ": " 007 ", "": None},
    }
    for sql_type, expected in cases.items():
        assert (
            evaluate_expression(spark, expected, parse_field(col("value"), sql_type))
            == expected
        )
