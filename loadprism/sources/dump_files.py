"""SQL dump sources: a folder of text files or a table of numbered lines."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    struct,
    substr,
    unhex,
    url_decode,
    when,
)

from loadprism.functions.text import decode_partition_value
from loadprism.sources import files
from loadprism.sources.dump_definitions import is_definition_candidate
from loadprism.sources.dump_format import DumpFormat, DumpText
from loadprism.sources.numbering import NumberedScan, with_split_columns
from loadprism.sources.scratch import prepare_lookup_table

#: Matches in-progress uploads and marker files: dot-prefixed paths and Hadoop's temporary and marker names.
NON_DUMP_PATTERN = r"(^|/)(\.|_temporary/|_SUCCESS$)|\._COPYING_$"

# Split on line feeds only, because a bare carriage return can appear inside a quoted string.
_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

#: File and folder names that Spark's readers skip regardless of their options.
_SKIPPED_NAME_PATTERN = r"(_[^=/]*|\.[^/]*|[^/]*\._COPYING_)"
_VIEWFS_ALIAS_PREFIX = "viewfs://loadprism-"


def _percent_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class DumpFolder:
    """Dumps stored as UTF-8 text files at any depth under a folder. ``folder`` may also point to a single dump.

    A dump's path is its file path relative to the folder. A dump too large to transfer as one file can be split
    into part files, ordered by name, in a subfolder ``dump_path=<encode_partition_value(path)>``. Every file,
    even an empty one, is treated as a dump unless its path contains a match for the ``not_dumps`` regex.
    """

    spark: SparkSession
    folder: str
    dump_format: DumpFormat = DumpFormat()
    not_dumps: str = NON_DUMP_PATTERN

    def listing(self) -> DataFrame:
        """List each current ``dump_path`` with its ``files`` and a ``passed_over`` flag marking non-dump files."""
        self._require_readable_names()
        file_table = pa.table(
            {"file": pa.array(files.walk(self.spark, self.folder), pa.string())}
        )
        relative_path = self._relative(col("file"))
        is_excluded = relative_path.rlike(self.not_dumps)
        dump_path = when(is_excluded, relative_path).otherwise(
            self._dump_path(relative_path)
        )
        return (
            self.spark.createDataFrame(file_table)
            .groupBy(dump_path.alias("dump_path"), is_excluded.alias("passed_over"))
            .agg(collect_list("file").alias("files"))
        )

    def paths(self) -> DataFrame:
        """Return the ``listing`` without non-dump files."""
        return self.listing().filter("NOT passed_over").drop("passed_over")

    def text(self, only: DataFrame | None = None) -> DumpText:
        """Read all dumps, or just the listing rows in ``only``, which avoids listing the folder again."""
        # Collects only file names to the driver, and no more than Spark itself lists to plan the scan.
        file_paths = (
            (self.paths() if only is None else only)
            .select(explode("files"))
            .toArrow()[0]
            .to_pylist()
        )
        return self.numbered(with_split_columns(self._read(file_paths)))

    def arrivals(self, **options: str) -> DataFrame:
        """Stream the raw text of new dumps, as input for ``numbered``. Dumps listed by ``unwatched`` are omitted."""
        self._require_readable_names()
        reader = self.spark.readStream.options(
            **(_TEXT_OPTIONS | files.NO_FILE_AGE_LIMIT_OPTIONS | options)
        )
        stream_df = with_split_columns(reader.text(files.literal(self.folder)))
        if self.not_dumps == NON_DUMP_PATTERN:
            # Spark's listing already skips these names, and a filter would decode and match the path for every line.
            return stream_df
        return stream_df.filter(
            ~self._relative(_percent_decode(col("file_uri"))).rlike(self.not_dumps)
        )

    def unwatched(self) -> DataFrame:
        """List the dumps that Spark's streaming file source skips because of their names."""
        is_hidden = exists(
            "files",
            lambda file: self._relative(file).rlike(
                rf"(\A|/){_SKIPPED_NAME_PATTERN}(/|\z)"
            ),
        )
        return self.paths().filter(is_hidden)

    def numbered(self, raw_df: DataFrame) -> DumpText:
        """Add line numbers to the raw text of complete dumps. The counting pass also extracts the ``outline``."""
        raw_line = col("value")
        dump_path = self._dump_path(self._relative(_percent_decode(col("file_uri"))))
        line = (
            when(raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1))
            .otherwise(raw_line)
            .alias("line")
        )
        scan = NumberedScan(
            raw_df,
            "line_no",
            {"dump_path": dump_path},
            note=when(is_definition_candidate(raw_line), struct(raw_line)),
        )
        lines_df, outline_df = (
            df.select("dump_path", "line_no", line)
            for df in (scan.rows(), scan.notes())
        )
        return DumpText(lines_df, outline_df, self.dump_format)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read files as text. Files that Spark would skip are mounted under a ViewFS alias for this scan only."""
        mounts = {}
        input_paths = []
        alias_root = f"{_VIEWFS_ALIAS_PREFIX}{uuid.uuid4().hex}"
        for path in paths:
            if re.fullmatch(_SKIPPED_NAME_PATTERN, posixpath.basename(path)):
                # The alias hex-encodes the real path and keeps the extension, which determines the compression codec.
                alias = f"/{path.encode().hex()}/dump{re.search(r'([.][a-z0-9]+)?$', path)[0]}"
                mounts[
                    f"fs.viewfs.mounttable.{posixpath.basename(alias_root)}.link.{alias}"
                ] = quote(path, safe=":/@")
                path = alias_root + alias
            input_paths.append(files.literal(path))
        return self.spark.read.options(**_TEXT_OPTIONS, **mounts).text(input_paths)

    def _relative(self, file: Column) -> Column:
        """Return a file's path relative to the folder, resolving ViewFS aliases."""
        alias_target = unhex(split_part(file, lit("/"), lit(4))).cast("string")
        path = regexp_replace(
            when(file.startswith(_VIEWFS_ALIAS_PREFIX), alias_target).otherwise(file),
            r"\A[^:]+:(//[^/]*)?",
            "",
        )
        relative_path = substr(
            path, lit(len(files.absolute_path(self.spark, self.folder).rstrip("/")) + 2)
        )
        return coalesce(
            nullif(relative_path, lit("")), lit(posixpath.basename(self.folder))
        )

    @staticmethod
    def _dump_path(relative_path: Column) -> Column:
        partition_value = regexp_extract(
            relative_path, r"(?:\A|/)dump_path=([^/]+)/[^/]+\z", 1
        )
        return when(
            partition_value != "", decode_partition_value(partition_value)
        ).otherwise(relative_path)

    def _require_readable_names(self) -> None:
        if files.hides_non_ascii_names(self.spark, self.folder):
            for _, dir_names, file_names in os.walk(
                files.absolute_path(self.spark, self.folder)
            ):
                if non_ascii_names := [
                    name for name in dir_names + file_names if not name.isascii()
                ]:
                    raise OSError(
                        f"Spark cannot see {non_ascii_names[0]!r} in this locale; start it with LC_ALL=C.UTF-8"
                    )


@dataclass(frozen=True)
class DumpTable:
    """Dumps stored as a table of numbered lines, ideally sorted or partitioned by ``dump_path``."""

    table: DataFrame
    dump_format: DumpFormat = DumpFormat()

    def listing(self) -> DataFrame:
        return self.paths().withColumn("passed_over", lit(False))

    def paths(self) -> DataFrame:
        return self.table.select("dump_path").distinct()

    def text(self, only: DataFrame | None = None) -> DumpText:
        """Read all dumps, or just the listing rows in ``only``, whose path range is pushed down to the scan."""
        lines_df = self.table
        if only is not None:
            paths_df = prepare_lookup_table(only.select("dump_path"), "dumps")
            in_range = col("dump_path").between(
                *paths_df.agg(F.min("dump_path"), F.max("dump_path")).first()
            )
            lines_df = lines_df.filter(in_range).join(
                paths_df, "dump_path", "left_semi"
            )
        return DumpText(lines_df, lines_df, self.dump_format)


DumpSource = DumpFolder | DumpTable
