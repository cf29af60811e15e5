"""Cluster similar error messages into families without hand-written patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadprism.functions.text import first_line
from loadprism.operators.components import connected_components
from loadprism.run import Run, single_run
from loadprism.sources.scratch import prepare_lookup_table, materialize

_MIN_WORDS = 3
_HASH_SEEDS = (1, 2)


def _word_hash(seed: int, word: Column, position: Column) -> Column:
    return xxhash64(lit(seed), position, word)


def _line_hash(seed: int) -> Column:
    hashes = transform("words", lambda word, position: _word_hash(seed, word, position))
    return aggregate(
        hashes, lit(0).cast("long"), lambda acc, word_hash: acc.bitwiseXOR(word_hash)
    )


def _generate_templates(messages: DataFrame) -> DataFrame:
    """Generate one ``template`` per message and word: the first line with that word masked. Short lines are not masked.

    A template is identified by a 128-bit hash, the XOR of its word hashes. Masking a word takes one
    more XOR, which keeps the cost linear in the length of the line.
    """
    is_maskable = size("words") >= _MIN_WORDS
    word, position = col("word"), col("place")
    masked_hashes = [
        col(f"hash_{seed}").bitwiseXOR(
            when(word.isNull(), 0).otherwise(_word_hash(seed, word, position))
        )
        for seed in _HASH_SEEDS
    ]
    return (
        messages.withColumn(
            "words", array_remove(split(first_line("err_msg"), " "), "")
        )
        .withColumns(
            {
                "n_words": size("words"),
                **{f"hash_{seed}": _line_hash(seed) for seed in _HASH_SEEDS},
            }
        )
        .select(
            "*",
            posexplode_outer(when(is_maskable, col("words"))).alias("place", "word"),
        )
        .select(
            "message_id", struct("n_words", position, *masked_hashes).alias("template")
        )
    )


@single_run
def error_families(run: Run) -> DataFrame:
    """Assign each distinct error message to a family, identified by the family's lowest ``tx_id``.

    Two messages are linked if their first lines have the same words, or have at least three words and
    differ in only one. Families are the connected components of this graph. Linked messages share a
    template, and each gets an edge only to that template's first message, which avoids pairwise comparison.
    """
    messages = run.tx.dropna(subset="err_msg").groupBy("err_msg")
    messages = materialize(
        messages.agg(count("*").alias("n_tx"), F.min("tx_id").alias("message_id")),
        "messages",
    )
    templates = _generate_templates(messages)
    template_stats = templates.groupBy("template").agg(
        F.min("message_id").alias("first_id"), count("*").alias("n")
    )
    edges = templates.join(
        prepare_lookup_table(template_stats.filter(col("n") > 1), "templates"),
        "template",
    )
    components = connected_components(edges.select("message_id", "first_id"))
    members = messages.join(
        components, col("message_id") == col("node"), "left"
    ).select("err_msg", "n_tx", coalesce("component", "message_id").alias("family_id"))
    families = members.groupBy("family_id").agg(
        count("*").alias("family_messages"), F.sum("n_tx").alias("family_tx")
    )
    return members.join(prepare_lookup_table(families, "families"), "family_id").select(
        "err_msg", "n_tx", "family_id", "family_messages", "family_tx"
    )
