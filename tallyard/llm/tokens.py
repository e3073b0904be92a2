"""Tokenize documents with a byte-level BPE tokenizer and split the token ids into chunks.

A few frequent words make up most of a corpus, and byte-level BPE never merges across the space before
a word or between a word and its trailing punctuation. Each distinct word in a batch is therefore
tokenized once, and the texts are reassembled from the results. The ids are identical to those from
tokenizing each text in full, at a fraction of the cost.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from tallyard.llm.arrays import concat_ranges

# First bytes of characters that are never whitespace: ASCII letters and digits, and most UTF-8 lead bytes.
_IS_WORD_START = np.array(
    [bytes([b]).isalnum() or (b > 0xC2 and not 0xE1 <= b <= 0xE3) for b in range(256)]
)
_IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
_DELIMITERS = ",.\n"
_WORDS_PER_CALL = 64
_TEXT_BATCH_SIZE = 512
_TOKEN_ID_DTYPE = np.dtype("<u4")


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents
    longer than ``max_tokens`` are split, and only their first chunk may be shorter than that. ``ids``
    holds little-endian uint32 values. The tokenizer file is read on the driver and broadcast.

    A null or empty text yields just ``eos_id``. Invalid UTF-8 is decoded as replacement characters.
    Rows with a null or duplicate id are chunked like any other. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_definition(tokenizer_file)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or WordwiseEncoder(tokenizer_broadcast.value)
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_chunks(
                    batch["doc_id"][row_slice], ids, offsets, max_tokens, eos_id
                )

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class WordwiseEncoder:
    """Tokenizes batches of texts, encoding each distinct word only once per batch."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each sub-batch's row slice, flattened token ids and per-text offsets, including the end offset."""
        row_slices = [
            slice(start, start + _TEXT_BATCH_SIZE)
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        words, bounds = zip(
            *(_split_words(texts[row_slice]) for row_slice in row_slices)
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        lookup = self._encode_words(
            dict_encoded.chunks[-1].dictionary if len(dict_encoded) else words[0]
        )
        position = 0
        for row_slice, word_offsets in zip(row_slices, bounds):
            ids = lookup.take(
                word_indices.slice(position, word_offsets[-1]).combine_chunks()
            )
            position += word_offsets[-1]
            yield row_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_string_buffers(words)
        padded = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        # Words are encoded in concatenated segments. A word without a leading space could merge
        # with the previous one, so it starts a new segment.
        can_concat = (
            (padded[starts] == ord(" "))
            & _IS_WORD_START[padded[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        segments = (
            data[a:b].tobytes().decode()
            for a, b in itertools.pairwise([*starts[~can_concat], len(data)])
        )
        encoded = (
            self.tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0].ids
            for segment in segments
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), _TOKEN_ID_DTYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _load_byte_level_definition(tokenizer_file: str) -> str:
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if definition["normalizer"] or not is_supported:
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE without a normalizer and a prefix space"
        )
    if any(
        set(token["content"]) & set(" " + _DELIMITERS) or token["rstrip"]
        for token in definition["added_tokens"]
    ):
        raise ValueError(f"{tokenizer_file} has added tokens that reach across words")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Also return each text's word offset and the end offset."""
    data, text_offsets = _get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]]
    delimiter_offsets = 1 + np.flatnonzero(
        np.logical_or.reduce([data[1:] == ord(char) for char in _DELIMITERS])
    )
    is_boundary[delimiter_offsets] = _IS_LETTER[data[delimiter_offsets - 1]]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return words, np.searchsorted(bounds, text_offsets)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string array's bytes and the string offsets into it."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_chunks(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    eos_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    n_chunks = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize,
        np.insert(ids, offsets[1:], eos_id),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), [None, *map(pa.py_buffer, buffers)]
    )
    metadata = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch({**metadata, "ids": packed_ids.cast(pa.binary())})
