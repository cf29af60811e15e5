"""Error frequency reports.

Transactions are pre-aggregated by script and message before the join with ``scripts``. This avoids
skew from hot scripts and from the null message that most transactions share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from loadprism.functions.moments import coalesce_zero, safe_divide
from loadprism.functions.outcomes import failed
from loadprism.functions.text import error_signature
from loadprism.operators.relations import script_names
from loadprism.run import Run, single_run


def error_summary_by_script(run: Run) -> DataFrame:
    """Count transactions per script and error message, whether or not they succeeded.

    The null message always has a count of 0. It represents transactions without a message and scripts that never ran.
    """
    counts = run.tx.groupBy(run.keys("script_id", "err_msg")).agg(
        count("err_msg").alias("error_count")
    )
    return (
        script_names(run)
        .join(counts, run.keys("script_id"), "left")
        .fillna(0, ["error_count"])
    )


def error_summary(run: Run) -> DataFrame:
    """Count transactions of known scripts per error message.

    Each row includes the first script by name with that message, and rows are sorted by that name.
    """
    return (
        error_summary_by_script(run)
        .groupBy(run.keys("err_msg"))
        .agg(
            F.sum("error_count").alias("error_count"),
            F.min(struct("script_name", "script_id")).alias("script"),
        )
        .select(
            run.keys("err_msg", "error_count", "script.script_id", "script.script_name")
        )
        .orderBy(run.keys("script_name", "err_msg"))
    )


def script_outcomes(run: Run) -> DataFrame:
    """Return each script's transaction count, failure count and rate, and most frequent failure message."""
    by_message = run.tx.groupBy(run.keys("script_id", "err_msg")).agg(
        count("*").alias("n_tx"), count_if(failed()).alias("n_failed")
    )
    is_error = col("err_msg").isNotNull() & (col("n_failed") > 0)
    frequency_sort_key = struct((-col("n_failed")).alias("negated_count"), "err_msg")
    by_script = by_message.groupBy(run.keys("script_id")).agg(
        F.sum("n_tx").alias("n_tx"),
        F.sum("n_failed").alias("n_failed"),
        F.min(when(is_error, frequency_sort_key)).alias("top"),
    )
    return (
        script_names(run)
        .join(by_script, run.keys("script_id"), "left")
        .select(
            *run.keys("script_id", "script_name"),
            coalesce_zero("n_tx").alias("n_tx"),
            coalesce_zero("n_failed").alias("n_failed"),
            safe_divide("n_failed", "n_tx").alias("failure_rate"),
            col("top.err_msg").alias("top_error"),
            coalesce_zero(-col("top.negated_count")).alias("top_error_count"),
        )
    )


@single_run
def error_signatures(run: Run) -> DataFrame:
    """Summarize errors by signature, grouping messages that differ only in numbers, case, whitespace or stack trace."""
    return (
        run.tx.filter(col("err_msg").isNotNull())
        .groupBy(error_signature("err_msg").alias("signature"))
        .agg(
            count("*").alias("n_tx"),
            count_distinct("err_msg").alias("n_messages"),
            count_distinct("script_id").alias("n_scripts"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.min("err_msg").alias("example"),
        )
    )
