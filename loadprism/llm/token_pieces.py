"""Tokenize documents into chunks of token ids that each fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from loadprism.llm.batches import (
    array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    build_output_schema,
    iter_batch_slices,
)
from loadprism.llm.corpus import read_tokenizer, sanitize_text, unnest_row
from loadprism.llm.text_encoder import TextEncoder, extract_merge_ranks

_CHUNK_COLUMNS = ("piece", "start", "length", "ids")

#: Number of batch slices that share a vocabulary. Higher values re-encode fewer words but use more memory.
_SLICES_PER_BATCH = 8


def _build_chunk_batch(
    rows: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_length
    lengths = np.minimum(ends, max_length)
    packed_ids = array_from_buffers(
        np.insert(ids, offsets[1:], eos_id),
        4 * lengths_to_offsets(lengths),
        pa.binary(),
    )
    columns = [
        rows.take(doc_idx),
        chunk_idx.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["row", *_CHUNK_COLUMNS])


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns one row per chunk, with the ``keep`` columns, ``piece``, ``start``, ``length`` and ``ids``. When a
    document is split, its first chunk holds the remainder and all others are full. ``start`` is the chunk's token
    offset in the document, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers. An empty
    text yields only ``eos_id``. ``tokenizer_path`` must point to a ``tokenizers`` library file. The tokenizer
    adds no special tokens, but special token strings in the text are encoded as special tokens.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    merge_ranks = extract_merge_ranks(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        slice_iter = (
            batch_slice for batch in batches for batch_slice in iter_batch_slices(batch)
        )
        while slices := list(islice(slice_iter, _SLICES_PER_BATCH)):
            encoder = encoder or TextEncoder(tokenizer_json, merge_ranks)
            for batch_slice, (ids, offsets) in zip(
                slices, encoder.encode([batch_slice["text"] for batch_slice in slices])
            ):
                yield _build_chunk_batch(
                    batch_slice["row"], ids, offsets, max_length, eos_id
                )

    texts = docs.select(struct(*keep).alias("row"), sanitize_text())
    chunks = texts.mapInArrow(
        tokenize_partition,
        build_output_schema(texts, "piece int, start long, length long, ids binary"),
    )
    return unnest_row(chunks, _CHUNK_COLUMNS)
