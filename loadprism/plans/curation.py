"""Jobs that validate or sample a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from loadprism.functions.outcomes import succeeded
from loadprism.operators.quality import check_summary, offending_rows
from loadprism.operators.relations import filter_known_scripts
from loadprism.run import Run, single_run
from loadprism.sources.scratch import broadcast_if_small, materialize
from loadprism.sources.store import RunStore

INVALID_ROWS_TABLE = "offending_rows"


@single_run
def validate_run(run: Run, run_name: str, store: RunStore) -> DataFrame:
    """Save rows that fail data quality checks to the run's ``offending_rows`` table and return their count per check.

    Raises ``SchemaError`` if a column is missing or has the wrong type. The run itself isn't modified.
    """
    store.save_table(run_name, INVALID_ROWS_TABLE, offending_rows(run), "replace")
    return check_summary(run, store.table(run_name, INVALID_ROWS_TABLE))


def _stratified_sample(run: Run, per_stratum: int, seed: int) -> DataFrame:
    """Select the transactions with the lowest hashes per stratum. Each task applies the limit before the shuffle."""
    strata_keys = ["script_id", "successful"]
    tx = run.tx.select("script_id", succeeded().alias("successful"), "tx_id")
    stratum_sizes = filter_known_scripts(
        tx.groupBy(strata_keys).agg(count("*").alias("size")), run
    )
    stratum_window = Window.partitionBy(strata_keys)
    return (
        tx.withColumn(
            "lot",
            row_number().over(
                stratum_window.orderBy(xxhash64(lit(seed), "tx_id"), "tx_id")
            ),
        )
        .filter(col("lot") <= per_stratum)
        .withColumn("sample_no", row_number().over(stratum_window.orderBy("tx_id")))
        .join(stratum_sizes, strata_keys)
        .select(
            *strata_keys,
            "sample_no",
            "tx_id",
            (col("size") / least("size", lit(per_stratum))).alias("weight"),
        )
    )


@single_run
def sample_run(
    run: Run, sample_name: str, store: RunStore, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Save a sample of complete transactions, stratified by script and outcome, as a separate run.

    Returns the sampled transactions with their step and request counts and their ``weight``, the number of
    transactions each represents. The sample is deterministic for the same rows and seed, regardless of row order.
    """
    sampled_tx = materialize(_stratified_sample(run, per_stratum, seed), "drawn-tx")
    lookup = broadcast_if_small(sampled_tx)

    def filter_to_sample(table_name: str, df: DataFrame) -> DataFrame:
        return df.join(
            lookup, "script_id" if table_name == "scripts" else "tx_id", "left_semi"
        )

    store.save_run(sample_name, run.transformed(filter_to_sample))
    sample = store.run(sample_name, schemas=run.schemas)
    return (
        sampled_tx.join(
            sample.steps.groupBy("tx_id").agg(count("*").alias("n_steps")),
            "tx_id",
            "left",
        )
        .join(
            sample.requests.groupBy("tx_id").agg(count("*").alias("n_requests")),
            "tx_id",
            "left",
        )
        .select(*sampled_tx.columns, "n_steps", "n_requests")
        .fillna(0, ["n_steps", "n_requests"])
    )
