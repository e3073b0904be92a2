"""Per-stage and end-to-end tests for the corpus pipeline. All email addresses are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyard.llm.tables import read_corpus_table
from tallyard.llm.tokens import default_tokenizer_path
from tallyard.sources.storage import stash
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import junk, make_edge_case_rows, prose, with_conflicting_columns

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


@pytest.fixture
def land(data):
    def write_corpus(rows, labels):
        data.land(
            "documents",
            pa.Table.from_pylist(
                [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
            ),
        )
        doc_ids = pa.array(list(labels), pa.int64())
        quality_labels = pa.array(list(labels.values()), pa.int32())
        data.land("labels", pa.table({"doc_id": doc_ids, "quality": quality_labels}))
        return data.path

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, land):
    texts = {n: (junk if n % 8 == 0 else prose)(n, 60 + n % 200) for n in range(400)}
    texts |= {n: f"{texts[n]} reader{n}@mail.example" for n in range(1, 400, 8)}
    duplicates = {400 + n: texts[n] for n in range(40)}
    rows = [
        (
            doc_id,
            text,
            (None, "en", "en")[index % 3],
            "hot" if index % 5 < 3 else "cold",
            None,
        )
        for index, (doc_id, text) in enumerate(
            [*texts.items(), *duplicates.items(), *make_edge_case_rows()]
        )
    ]
    data_dir = land(rows, {n: int(n % 8 > 0) for n in range(300)})

    stage_dfs = []
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stash(stage(spark, with_conflicting_columns(docs_df), data_dir))
        stage_dfs.append(docs_df)
    assert all(df.columns == list(COLUMNS) for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    clean_ids = {n for n in texts if n % 8}
    assert len(dict(filtered).keys() & texts.keys() ^ clean_ids) <= 3
    assert (
        dict(filtered).keys() & duplicates.keys()
        and not dict(deduplicated).keys() & duplicates.keys()
    )
    assert len(deduplicated) == len(
        {" ".join((text or "").split()) for _, text in filtered}
    )
    assert len(redacted) == len(deduplicated) and not any(
        "@" in (text or "") for _, text in redacted
    )
    assert {row for row in deduplicated if "@" not in (row[1] or "")} <= set(redacted)
    assert all(
        n_chars == (text and len(text)) or not text
        for text, n_chars in collect_rows(stage_dfs[2], "text", "n_chars")
    )
    assert set() < set(mixed) < set(redacted)

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    chunks = collect_rows(stage_dfs[-1].where("doc_id < 400"), "doc_id", "ids")
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in chunks
    ]
    assert_same_rows(decoded, [row for row in mixed if row[0] in texts])


def test_pipeline_handles_empty_corpus(spark, land):
    packed_df = corpus_pipeline.run(spark, land([], {}))
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
