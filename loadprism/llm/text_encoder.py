"""Token ids for many texts at once, equal to those that the ``tokenizers`` library gives text by text.

Byte-level BPE never merges across words, so each distinct word is encoded once. Most of the library's time
per word goes into offsets that nobody needs here. So where the merges provably follow from the ids alone,
ordinary words are merged by ``tiktoken`` with the same vocabulary, and the library takes all the others.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from loadprism.llm.batches import split_at_word_starts, lengths_to_offsets

_WORDS_PER_CALL = 128
_ORDINARY_WORDS_PER_CALL = 8192

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
#: First bytes of characters that can be neither white space nor the start of a special token.
_IS_WORD_START = _IS_LETTER | np.isin(
    np.arange(256), [*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

#: The pattern by which byte-level BPE splits a text before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Blocks of characters that all current Unicode versions class alike, without the separator and without ``<``.
_FAST_PATH_WORD_PATTERN = (
    r"^[\x01-;=-\x{6ff}\x{2000}-\x{206f}\x{3000}-\x{30ff}\x{4e00}-\x{9fa5}]+$"
)
_SEPARATOR = "\0"

#: Merging by rank can take time quadratic in a word's length, so a longer word isn't an ordinary one.
_MAX_FAST_PATH_BYTES = 512


def load_tokenizer(description: bytes) -> Tokenizer:
    """The tokenizer that a file describes, without truncation or padding."""
    tokenizer = Tokenizer.from_buffer(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts_word(content: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE splits whatever stands around: a space before a word, a stop or comma after one."""
    is_stop = (content == ord(".")) | (content == ord(","))
    return (content == ord(" ")) & np.roll(
        _IS_WORD_START[content], -1
    ) | is_stop & np.roll(_IS_LETTER[content], 1)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its words, each encoded on its own."""
    splitter = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
    )
    are_specials_apart = all(
        token.content.startswith("<")
        and not (token.lstrip or token.rstrip or set(token.content) & set(" .,"))
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_byte_level
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and are_specials_apart
    )


def extract_merge_ranks(description: bytes) -> dict[bytes, int] | None:
    """The id of each token's bytes, if always forming the token with the lowest id gives the tokenizer's own ids.

    It does when ids rise in the order of the merges and every token is the encoding of its own text: two
    neighbours that spell a token are then the very pair that makes it.
    """
    tokenizer = load_tokenizer(description)
    model = json.loads(description)["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not _supports_per_word_encoding(tokenizer)
        or "merges" not in model
        or any(map(model.get, options))
    ):
        return None
    ids = model["vocab"]
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not ids.keys() >= set(alphabet) or any(
        ids[first] >= ids[second] for first, second in pairwise(merged)
    ):
        return None
    if any(len(tokens) != 1 for tokens in map(tokenizer.model.tokenize, merged)):
        return None
    # A printable byte is spelled as itself, and the others, in order, as the characters from U+0100 on.
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    return {
        token.translate(unprintable).encode("latin-1"): ids[token]
        for token in alphabet + merged
    }


class TextEncoder:
    """Encodes inside a task. ``ranks`` is what ``merge_ranks`` returned for the same description."""

    def __init__(self, description: bytes, ranks: dict[bytes, int] | None) -> None:
        self._tokenizer = load_tokenizer(description)
        self._merger = None
        self._starts_word = (
            _starts_word
            if _supports_per_word_encoding(self._tokenizer)
            else lambda content: content < 0
        )
        if ranks:
            specials = {_SEPARATOR: max(ranks.values()) + 1}
            self._merger = tiktoken.Encoding(
                "",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=specials,
            )

    def _by_library(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(words), _WORDS_PER_CALL):
            some = (
                words[first : first + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            yield np.array(encoding.ids, "<u4"), np.bincount(
                np.array(encoding.word_ids, int), minlength=len(some)
            )

    def _by_rank(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(words), _ORDINARY_WORDS_PER_CALL):
            some = words[first : first + _ORDINARY_WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            ids = self._merger.encode_to_numpy(
                _SEPARATOR.join(some) + _SEPARATOR, allowed_special="all"
            )
            is_separator = ids == self._merger.max_token_value
            yield ids[~is_separator], np.diff(
                np.flatnonzero(is_separator), prepend=-1
            ) - 1

    def encode(self, parts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of texts, all their ids and where each text's ids start."""
        cut = split_at_word_starts(parts, self._starts_word)
        words = cut[0].vocabulary
        is_ordinary = np.zeros(len(words), bool)
        if self._merger:
            is_short = pc.less_equal(pc.binary_length(words), _MAX_FAST_PATH_BYTES)
            is_ordinary = np.asarray(
                pc.and_(
                    is_short, pc.match_substring_regex(words, _FAST_PATH_WORD_PATTERN)
                )
            )
        nothing = np.empty(0, "<u4"), np.empty(0, np.int64)
        runs = (
            nothing,
            *self._by_library(words.filter(~is_ordinary)),
            *self._by_rank(words.filter(is_ordinary)),
        )
        ids, lengths = map(np.concatenate, zip(*runs))
        place = (
            np.where(
                is_ordinary,
                np.cumsum(is_ordinary) + np.sum(~is_ordinary),
                np.cumsum(~is_ordinary),
            )
            - 1
        )
        starts, lengths = lengths_to_offsets(lengths)[place], lengths[place]
        return (part.expand(ids, starts, lengths) for part in cut)
