"""Reconcile re-sent dumps, which the load skips because of their duplicate run name, against the loaded dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lower

from loadprism.functions.sql import named_expressions
from loadprism.functions.text import extract_run_name
from loadprism.operators.corrections import ROW_KEYS_SQL
from loadprism.run import merge_schemas
from loadprism.sources.dump_files import DumpSource
from loadprism.sources.dump_rows import parse_dump_datasets
from loadprism.sources.scratch import prepare_lookup_table


def _build_comparison_pairs(paths: DataFrame) -> DataFrame:
    """Return each listed dump once for every (``resent_path``, ``base_path``) pair that it belongs to."""
    run_window = Window.partitionBy(lower(extract_run_name("dump_path")))
    pairs = paths.select(
        col("dump_path").alias("resent_path"),
        F.min("dump_path").over(run_window).alias("base_path"),
    )
    exploded_path = explode(array("resent_path", "base_path")).alias("dump_path")
    return (
        pairs.filter("resent_path != base_path")
        .select("*", exploded_path)
        .join(paths, "dump_path")
    )


def reconcile_resent_dumps(source: DumpSource) -> DataFrame:
    """Diff each re-sent dump against its run's first dump by path, per table and key.

    Requests are compared per step. ``n_same`` counts the rows common to both dumps, including duplicates, and
    ``status`` is ``added``, ``removed`` or ``changed``. Parsed values are compared rather than raw text, so row
    and column order are ignored. Dumps that were sent only once aren't parsed.
    """
    comparisons = prepare_lookup_table(
        _build_comparison_pairs(source.paths()), "comparisons"
    )
    compared_columns = ["table_name", *merge_schemas(source.dump_format.schemas).names]
    dump_text = source.text(comparisons.drop("resent_path", "base_path").distinct())
    return (
        parse_dump_datasets(dump_text)
        .filter("reason IS NULL")
        .join(comparisons, "dump_path")
        .groupBy("resent_path", "base_path", *compared_columns)
        .agg(
            *named_expressions(
                n_base="count_if(dump_path = base_path)",
                n_resent="count_if(dump_path = resent_path)",
            )
        )
        .groupBy(
            expr(
                f"struct(resent_path AS dump_path, base_path, table_name, {ROW_KEYS_SQL}) AS key"
            )
        )
        .agg(
            *named_expressions(
                n_same="sum(least(n_base, n_resent))",
                n_base="sum(n_base)",
                n_resent="sum(n_resent)",
            )
        )
        .filter("n_same < greatest(n_base, n_resent)")
        .selectExpr(
            "key.*",
            "CASE WHEN n_base = 0 THEN 'added' WHEN n_resent = 0 THEN 'removed' ELSE 'changed' END AS status",
            "n_base",
            "n_resent",
            "n_same",
        )
    )
