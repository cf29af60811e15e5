"""Step statistics updated incrementally per batch, without rescanning earlier steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadprism.concurrency import run_concurrently
from loadprism.functions import moments
from loadprism.functions.outcomes import succeeded
from loadprism.run import Run, single_run
from loadprism.sources.keyed_table import KeyedTable
from loadprism.sources.scratch import broadcast_if_small, materialize
from loadprism.sources.tables import union_by_name
from loadprism.sources.versions import VersionLog

_SCHEMA = f"waits_for bigint, label string, {moments.MOMENTS_SCHEMA}, first_batch int, last_batch int"


def _resolve_pending_steps(
    pending_steps: DataFrame, outcomes: DataFrame, batch_no: int
) -> DataFrame:
    """Mark rows of successful transactions as resolved, drop those of failed ones and leave the rest pending."""
    resolved_batch_no = when(col("succeeded"), batch_no)
    pending_tx_id = when(col("succeeded").isNull(), col("waits_for"))
    return (
        pending_steps.join(outcomes, col("waits_for") == col("tx_id"), "left")
        .filter(~col("succeeded").eqNullSafe(False))
        .withColumns(
            {
                "waits_for": pending_tx_id,
                "first_batch": resolved_batch_no,
                "last_batch": resolved_batch_no,
            }
        )
        .drop("tx_id", "succeeded")
    )


class StepTotals:
    """Persisted per-label moments for the steps of successful transactions.

    A step and its transaction may arrive in different batches, in either order. Steps whose transaction hasn't
    arrived stay pending, aggregated per transaction and label, and are added to the label's totals by the batch
    that reports it as successful. Totals and pending rows are committed together, keyed by batch number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = VersionLog(spark, f"{root}/moments")
        self._outcomes = KeyedTable(
            spark, f"{root}/outcomes", "tx_id bigint, succeeded boolean", ["tx_id"]
        )

    def merge(self, batch_no: int, tx: DataFrame, steps: DataFrame) -> bool:
        """Merge a batch idempotently. Return True if it was merged, or False if ``batch_no`` was already committed."""
        if self._versions.has_delivery(str(batch_no)):
            return False
        new_steps = (
            steps.dropna(subset="tx_id")
            .groupBy(col("tx_id").alias("waits_for"), "label")
            .agg(*moments.row_moments())
        )
        new_steps, _ = run_concurrently(
            self.spark,
            lambda: materialize(new_steps, "new-steps"),
            lambda: self._outcomes.upsert(
                tx.select("tx_id", succeeded().alias("succeeded"))
            ),
        )
        # Pending steps can only be resolved by this batch's transactions. Only new steps need a historical lookup.
        state = self._stored()
        previous_rows = _resolve_pending_steps(
            state.dropna(subset="waits_for"), self._outcomes.last_written(), batch_no
        )
        lookup_keys = broadcast_if_small(new_steps).select(
            col("waits_for").alias("tx_id")
        )
        new_rows = _resolve_pending_steps(
            new_steps, self._outcomes.read(matching=lookup_keys), batch_no
        )
        merged = (
            union_by_name(
                state.filter(col("waits_for").isNull()), previous_rows, new_rows
            )
            .groupBy("waits_for", "label")
            .agg(
                *moments.merge_moments(),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        version = self._versions.begin()
        merged.write.parquet(self._versions.folder(version, "moments"))
        self._versions.commit_delivery(version, str(batch_no))
        return True

    def statistics(self) -> DataFrame:
        """Return unrounded statistics in milliseconds, with the first and last batch that contributed to each label."""
        return self._totals().select(
            "label",
            "n",
            "min_ms",
            "max_ms",
            moments.mean_ms().alias("avg_ms"),
            moments.stddev_ms().alias("stddev_ms"),
            "first_batch",
            "last_batch",
        )

    def summary(self) -> DataFrame:
        """Return the statistics in the format used by the step reports."""
        return self._totals().select("label", *moments.step_statistics())

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions. A retention job may delete them only while no merge is running."""
        return (
            self._versions.folders_except(self._latest())
            + self._outcomes.unused_folders()
        )

    def _latest(self) -> list[int]:
        return [latest[0]] if (latest := self._versions.latest()) else []

    def _stored(self) -> DataFrame:
        return self._versions.read("moments", _SCHEMA, self._latest()).drop("version")

    def _totals(self) -> DataFrame:
        return self._stored().filter(col("waits_for").isNull())


@single_run
def merge_logged_batches(
    run: Run, batch_ends: Sequence[datetime], totals: StepTotals
) -> None:
    """Split a run into batches by ``logged_at`` and merge them in order, skipping batches already committed.

    Batches are numbered from 1. A final batch holds rows from the last boundary onward and those with a null timestamp.
    """
    logged_at = col("logged_at")
    for batch_no, (start, end) in enumerate(
        pairwise([None, *batch_ends, None]), start=1
    ):
        start_filter = (logged_at >= start) if start else lit(True)
        batch_filter = (
            (start_filter & (logged_at < end))
            if end
            else (start_filter | logged_at.isNull())
        )
        totals.merge(
            batch_no, run.tx.filter(batch_filter), run.steps.filter(batch_filter)
        )
