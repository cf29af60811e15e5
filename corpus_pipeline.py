"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the directory containing the ``documents`` and ``labels`` tables. All stages but the last return rows of ``docs``
unchanged, including extra columns. Empty input produces empty output, and null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.llm import (
    corpus,
    importance,
    mixing,
    packing,
    quality_rules,
    queries,
    simhash,
)
from loadprism.sources import files
from loadprism.sources.scratch import scratch_folder, scratch_scope
from loadprism.sources.tables import read_table
from loadprism.sources.versions import VersionLog


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short, repetitive, or outliers for their language and source."""
    return quality_rules.drop_rejected(docs, quality_rules.evaluate_quality(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter by importance resampling towards documents labelled good. Keep all rows if there are no such labels."""
    return importance.filter_sampled_docs(
        docs, importance.resample(docs, queries.quality_log_ratios(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    components = simhash.simhash_components(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return simhash.drop_near_duplicates(docs, components)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at a quarter of the input or the mean source size, whichever is larger.

    Sources within the cap are kept in full. Rows with no source are treated as one additional source.
    """
    return mixing.mix_sources(docs, mixing.compute_capped_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and placement. Sequences are numbered in mixture order."""
    chunks = queries.build_checksummed_chunks(
        corpus.with_storage_position(docs), "position"
    )
    packed = packing.pack_chunks(chunks, queries.SEQUENCE_TOKENS, order="position")
    return packed.select(*packed.drop("ids", "position").columns, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result as Parquet under the shared directory ``work_dir``.

    Stages committed by an earlier call are skipped, so an interrupted job loses at most one stage.
    Uncommitted output is neither read nor deleted. Use a separate ``work_dir`` for each corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        version_log = VersionLog(spark, f"{work_dir}/{name}")
        if latest_commit := version_log.latest():
            version, _ = latest_commit
        else:
            version = version_log.begin()
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(version_log.folder(version))
            version_log.commit(version)
        docs = spark.read.parquet(files.literal(version_log.folder(version)))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    return run_pipeline_stages(spark, sf_dir, scratch_folder(spark, "pipeline"))
