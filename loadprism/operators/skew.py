"""Low-cost detection and handling of data skew and of key cardinality too high for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

#: A group of up to this many rows is never worth splitting.
MAX_GROUP_ROWS = 100_000

#: Target number of narrow rows per aggregation task.
ROWS_PER_TASK = 500_000

_BUCKETS = 2**14


def _get_size_and_skew_condition(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[int, Column | None]:
    bucket = pmod(xxhash64(*keys), _BUCKETS)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    row_count = sum(bucket_counts["count"])
    threshold = 2 * row_count // _BUCKETS + max_rows
    skewed_buckets = [
        bucket_id
        for bucket_id, count in zip(bucket_counts["bucket"], bucket_counts["count"])
        if count > threshold
    ]
    return row_count, bucket.isin(skewed_buckets) if skewed_buckets else None


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> Column | None:
    """Return a predicate on ``keys`` that matches every skewed group, or ``None`` if there are none.

    Intended for keys such as a tx or a step, where nearly all groups are tiny and skew handling for each
    would be wasteful. Only the counts of a fixed number of hash buckets are collected. A bucket is skewed
    if its count exceeds twice the mean by more than ``max_rows``, so small groups in that bucket match too.
    """
    return _get_size_and_skew_condition(df, keys, max_rows)[1]


def aggregate_with_scaled_partitions(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` for mostly tiny groups, scaling partitions with the row count.

    Spark's map-side partial aggregation makes each task hold every key in its split, which only pays off for skewed
    groups. All other rows are repartitioned by key first, so each task aggregates at most about ``ROWS_PER_TASK`` rows.
    """
    row_count, is_skewed = _get_size_and_skew_condition(df, keys, MAX_GROUP_ROWS)
    non_skewed_df = df if is_skewed is None else df.filter(~is_skewed)
    aggregated_df = (
        non_skewed_df.repartition(row_count // ROWS_PER_TASK + 1, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        aggregated_df
        if is_skewed is None
        else aggregated_df.unionByName(
            df.filter(is_skewed).groupBy(*keys).agg(*aggregates)
        )
    )
