"""Helpers for processing Arrow batches of text inside a task.

Texts are split into words and dictionary-encoded, so Python handles each distinct word only
once and per-occurrence work is vectorized in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Target bytes of text per batch slice. This bounds task memory, but a single text is never split.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from data and offset buffers, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def iter_batch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batch, each with about ``SLICE_BYTES`` of ``text``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def get_non_text_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch[name] for name in batch.schema.names if name != "text"}


def build_output_schema(df: DataFrame, computed_ddl: str) -> StructType:
    """Return the schema of ``df`` with ``text`` dropped and the ``computed_ddl`` columns appended."""
    return StructType([*df.drop("text").schema, *StructType.fromDDL(computed_ddl)])


def map_texts(
    df: DataFrame, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the columns that ``compute`` derives from it."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                yield pa.record_batch(
                    get_non_text_columns(batch_slice) | compute(batch_slice["text"])
                )

    return df.mapInArrow(process_batches, build_output_schema(df, schema))


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def expand(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its vocabulary entry's slice of ``values``. Return the values and new text offsets."""
        span_lengths = lengths[self.codes]
        return (
            values[concat_ranges(starts[self.codes], span_lengths)],
            lengths_to_offsets(span_lengths)[self.bounds],
        )


def dictionary_encode_words(word_lists: pa.Array, keep_mask: pa.Array) -> EncodedWords:
    """Encode lists of strings as ``EncodedWords``, keeping only the strings selected by ``keep_mask``."""
    encoded = word_lists.values.filter(keep_mask).dictionary_encode()
    bounds = lengths_to_offsets(keep_mask.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return dictionary_encode_words(word_lists, pc.not_equal(word_lists.values, ""))


def split_at_word_starts(
    text_arrays: list[pa.Array], is_word_start: Callable[[np.ndarray], np.ndarray]
) -> list[EncodedWords]:
    """Split texts losslessly before each byte flagged by ``is_word_start``. All results share one vocabulary."""
    words, bounds = [], []
    for texts in text_arrays:
        _, offsets, data = (texts := texts.cast(pa.string())).buffers()
        text_offsets = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(data or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        is_boundary = np.append(is_word_start(content), True)
        # The byte after a text's last byte belongs to the next text, so lookahead must not trigger a split here.
        is_boundary[text_offsets - text_offsets[0] - 1] = False
        is_boundary[text_offsets - text_offsets[0]] = True
        word_offsets = np.flatnonzero(is_boundary)
        words.append(array_from_buffers(content, word_offsets, pa.string()))
        bounds.append(np.searchsorted(word_offsets, text_offsets - text_offsets[0]))
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    codes = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(chunk) for chunk in words])
    )
    return [
        EncodedWords(encoded.dictionary, *codes_and_bounds)
        for codes_and_bounds in zip(codes, bounds)
    ]
