"""Full-table queries that run the corpus operators with production settings, each taking ``(spark, data_dir)``.

SQL next to a query is its DuckDB reference, covering as much of the result as SQL can express.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadprism.llm import importance, mixing, token_counts
from loadprism.llm.corpus import sample_labelled_docs
from loadprism.llm.embedding_dedup import embedding_components
from loadprism.llm.html_extraction import extract_main_text
from loadprism.llm.packing import pack_chunks
from loadprism.llm.quality_rules import evaluate_quality
from loadprism.llm.sharding import assign_shards
from loadprism.llm.simhash import simhash_components
from loadprism.llm.token_pieces import tokenize_into_chunks
from loadprism.llm.toxicity import fit_toxicity, score_toxicity
from loadprism.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.9
SHARDS = 24

#: Maximum number of documents labelled high quality used to fit the target model.
MAX_TARGET_EXAMPLES = 100_000

#: Selects the 20% holdout set, whose toxicity labels are excluded from training.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def build_checksummed_chunks(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize documents into chunks and add a CRC-32 checksum of each chunk's token ids."""
    chunks = tokenize_into_chunks(
        docs,
        PACKING_TOKENIZER,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        keep=("doc_id", *passthrough_cols),
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "ids",
        *passthrough_cols,
    )


def quality_log_ratios(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Fit the importance model with the unfiltered corpus as the raw set and high-quality documents as the target."""
    docs = _read_documents(spark, data_dir)
    positive_labels = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "quality AS label")
    )
    return importance.fit_log_ratios(
        docs, sample_labelled_docs(docs, positive_labels, MAX_TARGET_EXAMPLES)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_chunks(
        build_checksummed_chunks(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many of its characters fit within the token limit."""
    docs_with_size = _read_documents(spark, data_dir).withColumn(
        "n_bytes", expr("bigint(coalesce(octet_length(text), 0))")
    )
    return token_counts.prefix_token_counts(
        docs_with_size, COUNTING_TOKENIZER, keep=("doc_id", "n_bytes")
    ).select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Row counts are balanced, and identical texts hash to the same ring position."""
    return assign_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), SHARDS, key="text"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents"
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the limits for its language and source."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *signal_cols, "base_failed", "kept", "outliers"
    )


QUALITY_SIGNALS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = simhash_components(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree in the similarity graph and its near-duplicate component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture with capped source weights, or null if it is not selected."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.schedule_sources(
        docs, mixing.compute_capped_weights(docs)
    ).selectExpr("*", "position IS NOT NULL AS kept")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target and whether resampling keeps it."""
    return importance.resample(
        _read_documents(spark, data_dir), quality_log_ratios(spark, data_dir)
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {_HOLDOUT_PREDICATE}")
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, fit_toxicity(docs, labels)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(clauses) AS n_clauses",
    )
