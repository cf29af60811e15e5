"""Export report sections as CSV or Parquet with human-readable column headers."""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadprism.concurrency import run_concurrently
from loadprism.functions.text import decode_partition_value, encode_partition_value
from loadprism.session import concurrent_writers
from loadprism.sources import files
from loadprism.sources.numbering import NumberedScan, with_split_columns
from loadprism.sources.versions import VersionLog

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Spark's folder name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Section:
    """One dataset of an export, defined by its columns (name, type, header) and sort keys."""

    name: str
    columns: tuple[tuple[str, str, str], ...]
    order: tuple[str, ...]

    @property
    def headers(self) -> dict[str, str]:
        return {name: header for name, _, header in self.columns}

    def retyped(self, column_names: Collection[str], new_type: str) -> Section:
        """Return a copy with the given columns set to ``new_type``, for example to read back string IDs."""
        columns = (
            (name, new_type if name in column_names else old_type, header)
            for name, old_type, header in self.columns
        )
        return replace(self, columns=tuple(columns))


def _parse_partition_value(folder: str) -> str:
    """Extract the value from a ``key=value`` partition folder name."""
    return folder.rpartition("=")[2]


def _run_key(run_folder: str) -> str:
    """Return the decoded, lowercased run name of a folder for case-insensitive matching."""
    return unquote(_parse_partition_value(run_folder).replace("~", "%")).lower()


class ExportFolder:
    """Reads and writes exports partitioned as ``<root>/run=<name>/export=<n>/section=<name>``.

    A section's rows are sorted across its part files in file name order, and each file includes the headers. An
    export is written under ``_staging``, moved into its run's folder as a whole and then committed with a
    ``_COMPLETE`` marker. The superseded export is moved to ``_replaced`` in the run's folder; nothing is deleted.
    The run's folder therefore exposes one complete export of each section. If a job is interrupted, or the storage
    lacks atomic folder renames, the highest-numbered export with a marker is the current one.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "csv"):
        if file_format not in ("csv", "parquet"):
            raise ValueError(
                f"file_format must be 'csv' or 'parquet', not {file_format!r}"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._staging = VersionLog(spark, f"{root}/_staging")

    def write(self, runs_df: DataFrame, sections: Mapping[Section, DataFrame]) -> None:
        """Export every run in ``runs_df``, including empty ones. All DataFrames must have a ``run_name`` column."""
        version = self._staging.begin()
        # A task that runs out of concurrent writers re-sorts its remaining rows by partition, losing their order.
        with concurrent_writers(self.spark, 0):
            run_concurrently(
                self.spark,
                *(
                    functools.partial(self._stage, version, *item)
                    for item in sections.items()
                ),
            )
        folders_by_run_key = defaultdict(list)
        for folder in files.glob(self.spark, f"{files.literal(self.root)}/run=*"):
            folders_by_run_key[_run_key(folder)].append(folder)
        for (encoded_name,) in (
            runs_df.select(encode_partition_value("run_name"))
            .distinct()
            .toLocalIterator()
        ):
            run_partition = f"run={encoded_name or _HIVE_DEFAULT_PARTITION}"
            self._publish(version, run_partition, sections)
            for folder in folders_by_run_key.get(_run_key(run_partition), ()):
                self._retire(folder, version, {section.name for section in sections})

    def read(self, section: Section, numbered: bool = False) -> DataFrame:
        """Read a section from every run's current export using its schema. ``numbered`` adds a ``row_no`` column."""
        columns_ddl = ", ".join(
            f"`{header}` {data_type}" for _, data_type, header in section.columns
        )
        schema = f"{columns_ddl}, run string, export int, section string"
        # By default Spark also reads quoted empty strings as null; a unique sentinel for nullValue prevents that.
        options = {
            **CSV_OPTIONS,
            "format": self.file_format,
            "nullValue": uuid.uuid4().hex,
        }
        df = files.scan_partitions(
            self.spark, self.root, self._current_folders(section), schema, **options
        )
        if numbered:
            df = NumberedScan(
                with_split_columns(df), "row_no", {"run": col("run")}
            ).rows()
        value_columns = [
            col(header).alias(name) for name, header in section.headers.items()
        ]
        return df.select(
            decode_partition_value("run").alias("run_name"),
            *(["row_no"] if numbered else []),
            *value_columns,
        )

    def _stage(self, version: int, section: Section, df: DataFrame) -> None:
        folder = self._staging.folder(version, section.name)
        format_section(section, df).write.save(
            folder, self.file_format, partitionBy="run", **CSV_OPTIONS
        )

    def _publish(
        self, version: int, run_partition: str, sections: Collection[Section]
    ) -> None:
        pending_folder = f"{self._staging.folder(version)}/{run_partition}"
        published_folder = f"{self.root}/{run_partition}/export={version}"
        for section in sections:
            staged_folder = (
                f"{self._staging.folder(version, section.name)}/{run_partition}"
            )
            section_folder = f"{pending_folder}/section={section.name}"
            if files.exists(self.spark, staged_folder):
                files.move(self.spark, staged_folder, section_folder)
            elif self.file_format == "csv":
                files.create_text_file(
                    self.spark,
                    f"{section_folder}/part-00000.csv",
                    ",".join(section.headers.values()) + "\n",
                )
            else:
                files.create_marker(self.spark, f"{section_folder}/_EMPTY")
        files.move(self.spark, pending_folder, published_folder)
        files.create_marker(self.spark, f"{published_folder}/_COMPLETE")

    def _retire(self, run_folder: str, version: int, section_names: set[str]) -> None:
        """Move older exports to ``_replaced`` if their sections are a subset of ``section_names``."""
        for export_folder in files.glob(
            self.spark, f"{files.literal(run_folder)}/export=*"
        ):
            existing_sections = set(
                map(
                    _parse_partition_value,
                    files.glob(self.spark, f"{files.literal(export_folder)}/section=*"),
                )
            )
            if (
                int(_parse_partition_value(export_folder)) < version
                and existing_sections <= section_names
            ):
                files.move(
                    self.spark,
                    export_folder,
                    f"{run_folder}/_replaced/{posixpath.basename(export_folder)}",
                )

    def _current_folders(self, section: Section) -> list[str]:
        def find_exports_containing(name: str) -> set[str]:
            matches = files.glob(
                self.spark, f"{files.literal(self.root)}/run=*/export=*/{name}"
            )
            return set(map(posixpath.dirname, matches))

        complete_exports = find_exports_containing(
            f"section={section.name}"
        ) & find_exports_containing("_COMPLETE")
        sorted_exports = sorted(
            complete_exports, key=lambda folder: int(_parse_partition_value(folder))
        )
        latest_by_run = {
            _run_key(posixpath.dirname(folder)): folder for folder in sorted_exports
        }
        return [f"{folder}/section={section.name}" for folder in latest_by_run.values()]


def format_section(section: Section, df: DataFrame) -> DataFrame:
    """Sort by run and the section's sort keys, overriding any existing order, and rename columns to their headers."""
    select_exprs = [f"{name} AS `{header}`" for name, header in section.headers.items()]
    return (
        df.withColumn("run", encode_partition_value("run_name"))
        .orderBy("run", *section.order)
        .selectExpr("run", *select_exprs)
    )
