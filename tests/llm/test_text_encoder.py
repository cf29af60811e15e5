from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from loadprism.llm.corpus import read_tokenizer
from loadprism.llm.queries import PACKING_TOKENIZER
from loadprism.llm.text_encoder import TextEncoder, load_tokenizer, extract_merge_ranks

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "the",
    "é",
    "漢",
    "'s",
    "'",
    ".",
    "...",
    ",",
    "7",
    "<|endoftext|>",
]


@functools.cache
def encoders(description: bytes) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(description, extract_merge_ranks(description)), load_tokenizer(
        description
    )


def assert_matches_reference_tokenizer(description: bytes, texts: list[str]) -> None:
    encoder, tokenizer = encoders(description)
    batches = encoder.encode([pa.array([""]), pa.array(["sliced off", *texts])[1:]])
    actual = [
        text_ids.tolist()
        for ids, offsets in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in ["", *texts]
    ]


def make_byte_level_tokenizer(
    tokens: list[str], merges: list[tuple[str, str]]
) -> bytes:
    vocabulary = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str().encode()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_distinct_words_matches_encoding_full_texts(name, texts):
    assert_matches_reference_tokenizer(read_tokenizer(name), texts)


def test_character_classes_match_reference_tokenizer():
    characters = map(
        chr,
        [
            *range(0x800),
            *range(0x2000, 0x2100),
            *range(0x3000, 0x3200),
            *range(0x4E00, 0xA000, 7),
        ],
    )
    texts = [
        f"{char}'s a{char}b 1{char}2 ({char}) \n\n{char}{char}  {char}"
        for char in characters
    ]
    assert_matches_reference_tokenizer(read_tokenizer(PACKING_TOKENIZER), texts)


def test_very_long_words_and_whitespace_runs():
    texts = [
        fragment * repeats
        for fragment in ("x", "ab", " ", "\n", "é", "=")
        for repeats in (255, 256, 512, 513, 50_000)
    ]
    assert_matches_reference_tokenizer(read_tokenizer(PACKING_TOKENIZER), texts)


def test_only_byte_level_vocabularies_have_merge_ranks():
    assert len(extract_merge_ranks(read_tokenizer(PACKING_TOKENIZER))) == 50_256
    assert extract_merge_ranks(read_tokenizer("word_bpe_49k.json")) is None


@pytest.mark.parametrize(
    ("tokens", "merges", "has_ranks"),
    [
        (["ab", "bc", "abc"], [("a", "b"), ("b", "c"), ("ab", "c")], True),
        pytest.param(
            ["bc", "ab"], [("a", "b"), ("b", "c")], False, id="ids out of order"
        ),
        pytest.param(
            ["ab", "bc", "abc"],
            [("a", "b"), ("b", "c"), ("a", "bc")],
            False,
            id="unreachable token",
        ),
    ],
)
def test_merge_ranks_are_rejected_if_they_would_change_token_ids(
    tokens, merges, has_ranks
):
    description = make_byte_level_tokenizer(tokens, merges)
    assert (extract_merge_ranks(description) is not None) == has_ranks
    assert_matches_reference_tokenizer(description, ["abc", "bcab abcbc"])
