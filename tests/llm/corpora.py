"""Builders for small test corpora. All text in this module and in the tests in this directory is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ka lo mi ren tu sa vel dor in pe qua ny".split()

#: Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row row_key node bucket position slot shard before overall turn arc block rank weight kept n_words fingerprint"
    " component_id log_weight score clauses n_chars prefix_tokens sequence_id offset piece_no label vector count"
).split()


def make_prose(seed: int, n_words: int, max_syllables: int = 3) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  ÉCOLE école no-break 漢字 🙂 \x00 \x1c tab\there  ",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a b c d e a b c d e f a a a a a a",
    "it's  <|endoftext|> <s> ▁mark ▁ x  \n  y.\n\n z, 12,5.  <|endoftext|>",
    "x" * 20_000,
    make_prose(1, 40_000),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and ids starting at 0."""
    return make_table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, edge-case texts, ties, three identical rows, and an id with two texts."""
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, make_prose(2, 60), "xx", "web"),
        (None, make_prose(3, 60), None, None),
        (None, None, None, None),
    ]
    rows += [(100, make_prose(4, 60), "xx", "books")] * 3
    rows += [
        (101, make_prose(4, 60), None, "books"),
        (102, make_prose(5, 60), "xx", None),
        (102, "too short", "xx", None),
    ]
    return rows + [
        (-(2**63), make_prose(6, 60), "yy", "web"),
        (2**63 - 1, make_prose(7, 60), "yy", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).repartition(3)
    )


def reference_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component (naive reference implementation)."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
