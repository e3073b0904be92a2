"""Tests for the flat report queries: output schemas and digests derived from operator results."""

import hashlib
import struct
import zlib

import pyarrow as pa
import pytest
import xxhash

from tallyard.llm import queries
from tests.building import DataFolder
from tests.comparing import assert_same_rows, collect_rows

TEXT = "Hello world"
NOTHING, WHOLE = (hashlib.sha256(text.encode()).hexdigest() for text in ("", TEXT))
FINGERPRINT = xxhash.xxh64_hexdigest(b"hello world", seed=42)

EXPECTED = {
    queries.simhash_groups: (
        "doc_id bigint, fingerprint string, component_id bigint",
        [(1, FINGERPRINT, 1), (2, "0" * 16, 2)],
    ),
    queries.repeated_substrings: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [(1, 11, 0, 0, WHOLE), (2, 0, 0, 0, NOTHING)],
    ),
    queries.source_mix: (
        "doc_id bigint, source string, lang string, topic int, n_tokens bigint, rate double, copies bigint",
        [(1, None, None, None, 2, 1.0, 1), (2, None, None, None, 0, 1.0, 1)],
    ),
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
        [
            (1, 0, 0, 3, zlib.crc32(struct.pack("<3I", 15496, 995, 0)), 0, 0),
            (2, 0, 0, 1, zlib.crc32(bytes(4)), 0, 3),
        ],
    ),
    queries.embedding_groups: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
        [(1, 1, 1, True), (2, 1, 1, False)],
    ),
    queries.quality_rules: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, log_ratio double",
        [(1, 2, 10, 0, 0, 0, True, False, 0.0), (2, 0, 0, 0, 0, 0, True, False, 0.0)],
    ),
    queries.page_texts: (
        "page_id bigint, url string, text string, n_chars bigint",
        [(1, None, "😀\n<", 3)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("corpus"))
    vectors = pa.array([[1, 0], [1, 0.1]], pa.list_(pa.float32()))
    data.land("documents", pa.table({"doc_id": [1, 2], "text": [TEXT, None]}))
    data.land("labels", pa.table({"doc_id": [1], "quality": pa.array([1], pa.int32())}))
    data.land(
        "embeddings",
        pa.table(
            {
                "vec_id": [1, 2],
                "embedding": vectors,
                "label": pa.array([0, 0], pa.int32()),
            }
        ),
    )
    data.land("pages", pa.table({"page_id": [1], "html": ["<p>😀<p>&lt;"]}))
    return data.path


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_schema_and_rows(spark, folder, report):
    expected_schema, expected_rows = EXPECTED[report]
    result_df = report(spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert_same_rows(collect_rows(result_df), expected_rows)
