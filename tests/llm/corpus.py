"""Small test corpora. All texts, people, addresses and numbers in this folder are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu ña ßo".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor cell component copies data features fingerprint home id kept key length lines n_tokens node
number offset rank rate row row_hash score sequence_id spans terms topic trusted""".split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words, some frequent and most rare."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        token + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        for token in tokens
    ).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    return (
        " ".join(f"{token}$$$" for token in tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
    )[seed % 3]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts, null IDs, a duplicate row, and one ID with two texts."""
    texts = [None, "", " \t\n\v\f\r", "één 😀 word\x00", prose(901, 30_000)]
    duplicate = (first_id + 10, prose(902, 80))
    id_edge_cases = [
        (None, prose(903, 70)),
        (None, None),
        duplicate,
        duplicate,
        (duplicate[0], prose(904, 60)),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
