"""Store a run as a Spark catalog database, for SQL access and repeated analysis."""

from __future__ import annotations

from pyspark.sql import SparkSession

from loadprism.run import SCHEMAS, Run, single_run


@single_run
def save_to_catalog(run: Run, database: str, buckets: int) -> None:
    """Save the run's four tables to a new database. Fails if the database already exists.

    The large tables are bucketed and sorted by ``tx_id``, so they are shuffled once on write instead of
    in every report. Joins on ``tx_id`` and ``step_id`` also benefit if the session sets
    ``spark.sql.requireAllClusterKeysForCoPartition`` to false. Spark can't split a bucket, so use the
    run store instead for runs that are heavily skewed towards one tx.
    """
    spark = run.validated().scripts.sparkSession
    spark.sql("CREATE DATABASE IDENTIFIER(:name)", {"name": database})
    for name, schema in SCHEMAS.items():
        writer = run.table(name).write
        if "tx_id" in schema.names:
            writer = (
                run.table(name)
                .repartition(buckets, "tx_id")
                .write.bucketBy(buckets, "tx_id")
                .sortBy("tx_id")
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")


def read_catalog_run(spark: SparkSession, database: str) -> Run:
    """Read a run from the ``scripts``, ``tx``, ``step`` and ``object`` tables of a catalog database."""
    return Run(lambda name: spark.table(f"{database}.{name}")).validated()
