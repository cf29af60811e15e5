"""Streaming versions of the reports, for a run whose tables are streaming DataFrames.

No monitor sets a watermark: late rows are always counted, so results do not depend on arrival order
or batch size. Spark partially aggregates rows in each task before updating the state of a hot key,
and only changed keys are written to the output table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, max_by, when

from loadprism.functions.clock import to_time_slot, slot_start
from loadprism.functions.moments import total
from loadprism.functions.outcomes import is_bad_response, succeeded
from loadprism.operators.percentiles import (
    build_histogram,
    strict_percentiles_s,
    with_ranks,
)
from loadprism.operators.relations import (
    filter_with_start_time,
    filter_labelled,
    script_names,
    filter_by_path,
)
from loadprism.operators.request_reports import API_PREFIX
from loadprism.plans.incremental import StepTotals
from loadprism.run import Run, single_run
from loadprism.sources.keyed_table import KeyedTable
from loadprism.sources.scratch import broadcast_if_small
from loadprism.sources.tables import schema_to_ddl, union_by_name
from loadprism.streaming.feeds import Monitor


def _create_upsert_monitor(
    agg_df: DataFrame, keys: Sequence[str], folder: str
) -> Monitor:
    table = KeyedTable(
        agg_df.sparkSession, f"{folder}/table", schema_to_ddl(agg_df.schema), keys
    )
    return Monitor(
        agg_df, lambda batch_df, _: table.upsert(batch_df), table.read, folder
    )


@single_run
def error_monitor(run: Run, folder: str) -> Monitor:
    """Count errors per known script and message, with first-seen and last-seen timestamps."""
    errors_df = (
        run.tx.dropna(subset="err_msg")
        .join(script_names(run), "script_id")
        .groupBy("script_id", "script_name", "err_msg")
        .agg(
            count("*").alias("error_count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.min("tx_id").alias("first_tx_id"),
        )
    )
    return _create_upsert_monitor(errors_df, ["script_id", "err_msg"], folder)


@single_run
def api_monitor(
    run: Run, folder: str, prefix: str = API_PREFIX, minutes: int = 5
) -> Monitor:
    """Aggregate API traffic, bad responses and response time per path and window; late rows update their window."""
    window_stats_df = (
        filter_with_start_time(filter_by_path(run.requests, prefix))
        .groupBy(
            slot_start(to_time_slot("start_time", minutes), minutes).alias(
                "window_start"
            ),
            "path",
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(is_bad_response()).alias("n_bad"),
            avg("time_active").alias("avg_ms"),
            F.max("time_active").alias("max_ms"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    return _create_upsert_monitor(window_stats_df, ["window_start", "path"], folder)


@single_run
def tx_monitor(run: Run, folder: str) -> Monitor:
    """Aggregate all three streams into one record per tx, whose ``outcome`` is ``open`` until the tx row arrives.

    The streams are unioned and aggregated rather than joined, so the state holds one row per tx.
    """
    events_df = union_by_name(
        run.tx.select("tx_id", "script_id", succeeded().alias("succeeded")),
        run.steps.select(
            "tx_id", "step_id", "label", "time_active", lit(True).alias("is_step")
        ),
        run.requests.dropna(subset="tx_id").select(
            "tx_id", "bytes", lit(True).alias("is_request")
        ),
    )
    is_success = bool_or("succeeded")
    tx_summary_df = events_df.groupBy("tx_id").agg(
        when(is_success, "success")
        .when(~is_success, "failed")
        .otherwise("open")
        .alias("outcome"),
        F.max("script_id").alias("script_id"),
        count("is_step").alias("n_steps"),
        count("is_request").alias("n_requests"),
        total("time_active").alias("step_ms"),
        total("bytes").alias("request_bytes"),
        max_by("label", "step_id").alias("last_label"),
    )
    return _create_upsert_monitor(tx_summary_df, ["tx_id"], folder)


@single_run
def percentile_monitor(run: Run, folder: str) -> Monitor:
    """Maintain the same exact per-label percentiles as the batch reports.

    The state is a histogram keyed by label and duration, which distributes a skewed label across all
    partitions. After each micro-batch, ranks are recomputed only for the labels that changed.
    """
    histogram_df = build_histogram(filter_labelled(run.steps), ["label"])
    spark = histogram_df.sparkSession
    histogram_table = KeyedTable(
        spark,
        f"{folder}/histogram",
        schema_to_ddl(histogram_df.schema),
        ["label", "time_active"],
    )
    schema = "label string, n_steps bigint, p85_s double, p90_s double, p95_s double"
    table = KeyedTable(spark, f"{folder}/table", schema, ["label"])

    def process_batch(changed_bins_df: DataFrame, _: int) -> None:
        histogram_table.upsert(changed_bins_df)
        changed_labels_df = broadcast_if_small(
            histogram_table.last_written().select("label").distinct()
        )
        ranked_df = with_ranks(
            histogram_table.read(matching=changed_labels_df), ["label"]
        )
        table.upsert(
            ranked_df.groupBy("label").agg(
                F.sum("n").alias("n_steps"), *strict_percentiles_s()
            )
        )

    return Monitor(histogram_df, process_batch, table.read, folder)


@single_run
def step_monitor(run: Run, folder: str) -> Monitor:
    """Maintain step statistics, counting a step once both it and its successful tx have arrived.

    A stream-stream join would keep every step in state indefinitely. ``StepTotals`` buffers only the
    steps whose tx has not arrived yet.
    """
    events_df = union_by_name(
        run.tx.select("tx_id", "success", lit(True).alias("is_tx")),
        run.steps.select(
            "tx_id", "label", "time_active", "bytes", lit(False).alias("is_tx")
        ),
    )
    totals = StepTotals(events_df.sparkSession, f"{folder}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.merge(
            batch_id, tx=batch_df.filter("is_tx"), steps=batch_df.filter(~col("is_tx"))
        )

    return Monitor(events_df, process_batch, totals.summary, folder)
