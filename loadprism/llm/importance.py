"""Selection of documents similar to a target corpus using importance resampling (Xie et al., 2023).

Two generative models over hashed n-grams are fitted, one to the target corpus and one to the raw corpus.
A document's importance weight is its likelihood ratio under these models, and the Gumbel top-k trick samples
documents without replacement in proportion to those weights.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadprism.concurrency import run_concurrently
from loadprism.llm.batches import (
    EncodedWords,
    map_texts,
    splitmix64_mix,
    iter_batch_slices,
    split_words,
)
from loadprism.llm.corpus import row_key, sanitize_text, exclude_rejected_keys
from loadprism.operators.running import with_running_aggregate
from loadprism.sources.scratch import materialize

#: Log ratios are quantized to integer multiples of this step, so weights don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-24

_PLAIN_WORD_PATTERN = r"""^["'(]?[\pL\pM][\pL\pM'’-]*[)"']?[.,;:!?]?$"""


def _hash_ngram_features(words: EncodedWords, buckets: int) -> Iterator[np.ndarray]:
    """Yield bucket indices for the four n-grams ending at each word: unigrams and bigrams of words and word shapes.

    A word shape encodes whether the word is uppercase, contains anything besides letters and punctuation, or
    repeats the previous word. Shapes let a model detect low-quality text made of out-of-vocabulary words.
    """
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    doc_starts = words.bounds[words.bounds < len(hashes)]

    def lag(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[doc_starts] = 0
        return shifted

    shapes = (1 + is_upper + 2 * is_plain)[words.codes] + 4 * (hashes == lag(hashes))
    for tokens in (hashes, splitmix64_mix(shapes.astype(np.uint64))):
        yield (tokens % buckets).view(np.int64)
        yield (splitmix64_mix(3 * lag(tokens) + tokens) % buckets).view(np.int64)


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-gram occurrences per hash bucket across all documents. Each task emits at most ``buckets`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                for feature in _hash_ngram_features(
                    split_words(batch_slice["text"]), buckets
                ):
                    totals += np.bincount(feature, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    bucket_totals = (
        docs.select(sanitize_text())
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(buckets)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = 2**15, prior: float = 1000.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    Both models use additive smoothing with ``prior`` pseudocounts per bucket, after scaling the target counts to the
    raw total, so rare n-grams have negligible effect. If either corpus has no words, all log ratios are 0.
    """
    count_jobs = (
        functools.partial(ngram_counts, docs, buckets) for docs in (raw, target)
    )
    raw_counts, target_counts = run_concurrently(raw.sparkSession, *count_jobs)
    if not raw_counts.any() or not target_counts.any():
        return np.zeros(buckets)
    return np.log(
        target_counts * (raw_counts.sum() / target_counts.sum()) + prior
    ) - np.log(raw_counts + prior)


def importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, passage_words: int = 128
) -> DataFrame:
    """Compute each document's ``log_weight``, the log-likelihood ratio of the target model to the raw model.

    The ratio is computed over the full text, then normalized to ``passage_words`` words for longer texts so that
    length doesn't dominate. An empty text has a log weight of 0.
    """
    quantized_ratios = np.rint(log_ratios / _QUANTIZATION_STEP).astype(np.int64)

    def compute_log_weights(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        total = words.sum_per_text(
            sum(
                quantized_ratios[feature]
                for feature in _hash_ngram_features(words, len(quantized_ratios))
            )
        )
        return {
            "log_weight": total
            * _QUANTIZATION_STEP
            / np.maximum(np.diff(words.bounds) / passage_words, 1)
        }

    return map_texts(
        docs.select("doc_id", row_key("text"), sanitize_text()),
        compute_log_weights,
        "log_weight double",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``priority`` (``log_weight`` plus Gumbel noise), its 1-based ``rank``, and ``kept`` for the top ``k``.

    The noise is derived from a row hash, so task retries are deterministic; duplicate rows tie and get consecutive
    ranks. Since ``k`` may cover most of the corpus, rows are ranked in narrow priority bands, never in a single task.
    """
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64({seed}, row_key), 12) + 0.5D) / {2**52}"
    )
    with_priority = weights.selectExpr(
        "*", f"log_weight - ln(-ln({uniform_sql})) AS priority"
    )
    with_sort_key = with_priority.selectExpr(
        "*", f"bigint(-priority * {2**40}) AS place"
    )
    ranked = with_running_aggregate(
        with_sort_key, [], "place", "1", band_bits=(28, 6, 6)
    )
    return ranked.selectExpr(
        *with_priority.columns, "coalesce(before, 0) + 1 AS rank"
    ).selectExpr("*", f"rank <= {k} AS kept")


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    min_log_weight: float = -64.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents by importance weight, returning one row per document with ``kept`` set if sampled.

    Omit ``k`` to use this as a quality filter. It then defaults to the number of plausible target documents, those
    with a log weight of at least ``min_log_weight``, so nothing is dropped from a clean corpus. The default cutoff
    is half a nat per word of a passage, which tolerates short texts containing a few addresses or numbers.
    """
    weights = materialize(importance_weights(docs, log_ratios), "importance")
    return gumbel_top_k(
        weights,
        weights.filter(col("log_weight") >= min_log_weight).count() if k is None else k,
        seed,
    )


def filter_sampled_docs(docs: DataFrame, sample_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``sample_flags``. Duplicates remain only if all were sampled."""
    return exclude_rejected_keys(docs, row_key("text"), sample_flags.filter("NOT kept"))
