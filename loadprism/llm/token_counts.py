"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text changes how its end is tokenized, and a longer prefix can need fewer tokens than a shorter
one. The offsets of a single encoding therefore can't determine how much text fits a token budget. Once the
counts for all prefixes are stored, a text can be truncated to any budget in SQL without the tokenizer.

Byte-pair encoding (BPE) makes the counts cheap to compute. A token sequence is a valid encoding if and only if
every adjacent pair is the encoding of its own text. Of the tokens that end at a position, only one can therefore
follow the last token of the preceding prefix, and ``count[end] = count[start of that token] + 1``.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    reverse,
    size,
    struct,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from loadprism.llm.batches import (
    split_at_word_starts,
    lengths_to_offsets,
    get_non_text_columns,
    build_output_schema,
    iter_batch_slices,
)
from loadprism.llm.corpus import read_tokenizer, sanitize_text, unnest_row

#: SentencePiece's whitespace marker. It replaces spaces in tokens and is treated as a space in the input.
_SPACE_MARK = "▁"

#: Used to validate models: one that normalizes text or isn't BPE disagrees with the recurrence on some prefix.
_PROBE_TEXT = "  The ﬁrst  internationalization\tof 12345 <s> naïve 漢字 🙂 \U000e0041\U000e0042\n"

_PAIR_CACHE_SIZE = 2**18


class _PrefixCounter:
    """Computes prefix token counts for a SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(processor.vocab_size())
            if not any(is_special(token_id) for is_special in special_checks)
        }
        # A byte pair that occurs in no token is a safe boundary for splitting texts into independent words.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self.separable = np.zeros((256, 256), bool)
        self.separable[:, :128] = True
        self.separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.follows = functools.lru_cache(_PAIR_CACHE_SIZE)(self._follows)

    def _follows(self, left: str, right: str) -> bool:
        """Check that two tokens are unchanged when encoded together. The newline isolates the model's leading space."""
        return self.processor.encode(f"\n{left}{right}")[-1] == self.ids[right]

    def _starts_word(self, text_bytes: np.ndarray) -> np.ndarray:
        return self.separable[np.roll(text_bytes, 1), text_bytes]

    def _word_tables(self, sorted_words: Iterable[str]) -> np.ndarray:
        """Return each word's prefix token counts, reusing those of the prefix it shares with the previous word."""
        ids, follows = self.ids, self.follows
        all_counts = array("i")
        prev_word = ""
        last_tokens = [""]
        counts = array("i", [0])
        for word in sorted_words:
            common_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_len += 1
            del last_tokens[common_len + 1 :], counts[common_len + 1 :]
            for end in range(common_len + 1, len(word) + 1):
                start, token, n_tokens = end - 1, word[end - 1], 1
                if token not in ids:
                    n_tokens = len(token.encode())
                else:
                    while start and not (
                        token in ids and follows(last_tokens[start], token)
                    ):
                        start -= 1
                        token = word[start:end]
                last_tokens.append(token)
                counts.append(counts[start] + n_tokens)
            all_counts += counts[1:]
            prev_word = word
        return np.frombuffer(all_counts, np.int32)

    def tables(self, text_arrays: list[pa.Array]) -> Iterator[pa.Array]:
        """For each array of texts, yield a list array with the prefix token counts of each text."""
        prefixed = (
            pc.replace_substring(
                pc.binary_replace_slice(texts, 0, 0, " "), _SPACE_MARK, " "
            )
            for texts in text_arrays
        )
        word_batches = split_at_word_starts(list(prefixed), self._starts_word)
        vocabulary = word_batches[0].vocabulary
        order = pc.sort_indices(vocabulary).to_numpy()
        lengths = pc.utf8_length(vocabulary).to_numpy()
        word_prefix_counts = self._word_tables(
            vocabulary.take(order).to_numpy(zero_copy_only=False)
        )
        starts = np.empty(len(order), np.int64)
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        deltas = np.diff(word_prefix_counts, prepend=np.int32(0))
        deltas[starts] = word_prefix_counts[starts]
        for words in word_batches:
            text_deltas, offsets = words.expand(deltas, starts, lengths)
            cumulative = lengths_to_offsets(text_deltas)
            counts = (
                cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
            ).astype(np.int32)
            # Reuse the leading space's entry for the empty prefix, which is encoded without that space.
            counts[offsets[:-1]] = 0
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


def _load_validated_model(path: str) -> bytes:
    model_proto = read_tokenizer(path)
    counter = _PrefixCounter(model_proto)
    expected = [
        len(counter.processor.encode(_PROBE_TEXT[:end]))
        for end in range(len(_PROBE_TEXT) + 1)
    ]
    if next(counter.tables([pa.array([_PROBE_TEXT])])).to_pylist() != [expected] or any(
        "\n" in p for p in counter.ids
    ):
        raise ValueError(
            f"{path} must be a BPE model with byte fallback, no normalization and no line-break tokens"
        )
    return model_proto


def prefix_token_counts(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Return the ``keep`` columns and ``prefix_tokens``, whose entry ``i`` is the token count of ``text[:i]``.

    The counts match SentencePiece's encoding of each prefix on its own, without BOS or EOS tokens; strings
    such as ``<s>`` are treated as ordinary text. An empty text yields ``[0]``. No shuffle is required.
    """
    model_proto = _load_validated_model(model_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter, slices = counter or _PrefixCounter(model_proto), list(
                iter_batch_slices(batch)
            )
            for batch_slice, counts in zip(
                slices, counter.tables([batch_slice["text"] for batch_slice in slices])
            ):
                yield pa.record_batch(
                    get_non_text_columns(batch_slice) | {"prefix_tokens": counts}
                )

    texts = docs.select(struct(*keep).alias("row"), sanitize_text())
    return unnest_row(
        texts.mapInArrow(
            count_partition_tokens,
            build_output_schema(texts, "prefix_tokens array<int>"),
        ),
        ["prefix_tokens"],
    )


def total_tokens(counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return element_at(counts_col, -1).cast("long")


def max_prefix_length(
    budget: int | Column, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. ``budget`` must be non-negative."""
    within_budget = transform(reverse(counts_col), lambda count: count <= budget)
    return size(counts_col) - when(total_tokens(counts_col) <= budget, 1).otherwise(
        array_position(within_budget, True)
    )


def truncate_to_budget(
    budget: int | Column, text_col: str = "text", counts_col: str = "prefix_tokens"
) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left(col(text_col), max_prefix_length(budget, counts_col).cast("int"))
