"""Tests for tokenization against direct tokenizer output, and for packing against a brute-force bin search."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm.packing import assemble_sequences, best_fit, pack_chunks
from tallyard.llm.tokens import (
    WordwiseEncoder,
    default_tokenizer_path,
    tokenize_and_chunk,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_wordwise_encoder_matches_reference_tokenizer(plain_ids):
    rng = random.Random(1)
    encoder = WordwiseEncoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "'s",
        "'",
        "ll",
        "the",
        "é",
        "語",
        "😀",
    ]
    parts += ["12", ",", ".", "...", "<|endoftext|>", "\0"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)
    ]
    for texts in (
        [""],
        ["", "a"],
        random_texts,
        [*random_texts[:9], *[""] * 1100, *random_texts[:9]],
    ):
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [
            ids[start:end].tolist()
            for _, ids, offsets in encoded
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == list(map(plain_ids, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_selects_tightest_bin(case):
    capacity, lengths = case
    bin_loads = {}
    for index, (length, (bin_id, offset)) in enumerate(
        zip(lengths, best_fit(lengths, capacity))
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads[bin_id] if offset else bin_id == index
        bin_loads[bin_id] = offset + length


def test_packed_sequences_preserve_all_document_tokens(
    spark, plain_ids, many_partitions
):
    rows = [
        *((n, prose(n, n % 37)) for n in range(300)),
        (300, " a" * 63),
        (301, " a" * 64),
        *make_edge_case_rows(),
    ]
    packed_df = pack_chunks(
        with_conflicting_columns(
            tokenize_and_chunk(documents(spark, rows), default_tokenizer_path(), 64)
        ),
        64,
        shard_pieces=500,
    )

    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "ids")
    ):
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.02 * sum(row[3] for row in expected) / 64
    assert (
        dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_empty_input_and_invalid_arguments(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), default_tokenizer_path())
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no length from 1 to 2"):
        pack_chunks(
            tokenize_and_chunk(
                documents(spark, [(1, "one two three")]), default_tokenizer_path()
            ),
            2,
        )
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        tokenize_and_chunk(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
