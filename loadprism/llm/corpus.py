"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from loadprism.sources.numbering import NumberedScan, with_split_columns
from loadprism.sources.scratch import prepare_lookup_table, materialize


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def row_key(*content_cols: str) -> Column:
    """Build the key for joining results back to rows: the id plus a content hash, as ids may be null or duplicated."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("row_key")


def nest_row(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``working_cols`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unnest_row(df: DataFrame, added_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace any fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def exclude_rejected_keys(
    docs: DataFrame, key: Column, rejected: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected``, dropping documents whose ``key`` matches a ``row_key``.

    The texts are not shuffled if the measured size of the rejected keys is small enough to broadcast.
    """
    return unnest_row(
        nest_row(docs, key).join(
            prepare_lookup_table(rejected.select("row_key"), "rejected"),
            "row_key",
            "left_anti",
        )
    )


def with_storage_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and each row's 1-based ``position`` in the order the table was written.

    Spark doesn't read files in name order, so row order has to be recovered explicitly after a write.
    Input that is not a direct file scan is materialized first, which preserves its current order.
    """
    texts = docs.select("doc_id", "text")
    try:
        texts.metadataColumn("_metadata")
    except AnalysisException:
        texts = materialize(texts, "ordered-texts")
    return (
        NumberedScan(with_split_columns(texts), "position", {"series": lit(0)})
        .rows()
        .drop("series")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash-based sample of up to ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Nulls are ignored, and the highest label is used if an id has several.
    """
    deduped_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    return docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths resolve against the ``TOKENIZER_DIR`` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
