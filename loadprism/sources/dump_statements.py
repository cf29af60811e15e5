"""Reassemble SQL statements that span multiple lines.

A line starting with ``INSERT`` or ``REPLACE`` always begins a new statement, even inside quotes. This stops a malformed
statement from consuming the rest of its dump, and lets a dump be split at those lines without a sequential read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    regexp_count,
    regexp_substr,
    sort_array,
    struct,
    when,
)

from loadprism.functions.moments import coalesce_zero, total
from loadprism.sources.dump_definitions import is_definition_candidate
from loadprism.sources.dump_format import DumpText
from loadprism.sources.insert_lines import STATEMENT_PATTERN
from loadprism.sources.scratch import prepare_lookup_table, materialize

#: Matches up to the end of the line containing the first unquoted semicolon.
_STATEMENT_END_PATTERN = r"(?s)\A(?:[^';]++|'(?:[^'\\]++|\\.)*+')*+;[^\n]*+"

#: The parser's pattern with possessive quantifiers, which avoid deep Java regex recursion on long statements.
_WELL_FORMED_PATTERN = STATEMENT_PATTERN.replace(")*", ")*+")

#: Approximate per-row overhead in a sort, excluding the line's text.
_ROW_BYTES = 100


def _with_dump_offsets(bands_df: DataFrame) -> DataFrame:
    """Add ``dump_offset``, the cumulative size of all dumps that precede each band's dump in path order."""
    dump_sizes_df = bands_df.groupBy("dump_path").agg(F.sum("size").alias("size"))
    # This unpartitioned window sorts only one row per dump, so it is no larger than a dump listing.
    offset = F.sum("size").over(Window.orderBy("dump_path")) - col("size")
    return bands_df.join(
        dump_sizes_df.select("dump_path", offset.alias("dump_offset")), "dump_path"
    )


def _split_into_segments(
    dump_text: DumpText, lines_per_band: int, target_partition_bytes: int
) -> DataFrame:
    """Concatenate the lines from each statement start to the next into a ``passage``, with ``line_no`` and ``statement_no``.

    Dumps are split into bands (fixed-size line ranges), each identified by its ``offset`` in the dump. Lines before
    a band's first statement start are reassigned to the band of the preceding start, so a task collects whole
    statements without collecting a whole dump. Each partition (``portion``) holds consecutive bands, so the task
    count scales with input size and each task touches few dumps. Candidate table definition lines are also
    collected in ``outline``; they are the only lines kept before a dump's first statement start.
    """
    line, line_no = col("line"), col("line_no")
    start_line_no = when(
        line.startswith("INSERT") | line.startswith("REPLACE"), line_no
    )
    is_statement = start_line_no.isNotNull() & line.rlike(
        rf"\A({'|'.join(dump_text.dump_format.verbs)}) INTO `[^`]*+`"
    )
    row_size = coalesce_zero(octet_length(line)) + _ROW_BYTES
    lines_df = dump_text.lines.selectExpr(
        "dump_path", "line_no", "line", f"line_no DIV {lines_per_band} AS band"
    )
    preceding_window = (
        Window.partitionBy("dump_path")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bands_df = (
        lines_df.groupBy("dump_path", "band")
        .agg(
            F.min(start_line_no).alias("first_start"),
            count_if(is_statement).alias("n"),
            F.sum(row_size).alias("size"),
        )
        .withColumns(
            {
                "offset": coalesce_zero(F.sum("size").over(preceding_window)),
                "n_earlier": coalesce_zero(F.sum("n").over(preceding_window)),
            }
        )
        .withColumn(
            "earlier_offset",
            F.max(when(col("first_start").isNotNull(), col("offset"))).over(
                preceding_window
            ),
        )
    )
    bands_df = materialize(bands_df, "line-bands")
    (total_bytes,) = bands_df.agg(total("size")).first()
    num_partitions = max(
        total_bytes // target_partition_bytes + 1,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    band_keys = ["portion", "dump_path", "offset"]
    band_window = (
        Window.partitionBy(band_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_line = struct("line_no", "line")
    return (
        lines_df.join(
            prepare_lookup_table(_with_dump_offsets(bands_df), "placed-bands"),
            ["dump_path", "band"],
        )
        .withColumn(
            "offset", expr("if(line_no >= first_start, offset, earlier_offset)")
        )
        .filter(col("offset").isNotNull() | is_definition_candidate(line))
        .withColumn(
            "portion",
            expr(
                f"int((dump_offset + coalesce(offset, 0)) DIV {total_bytes // num_partitions + 1})"
            ),
        )
        .repartitionById(num_partitions, "portion")
        .withColumns(
            {
                "start": F.max(start_line_no).over(band_window),
                "n": count_if(is_statement).over(band_window),
            }
        )
        .groupBy(*band_keys, "start")
        .agg(
            F.min(col("n_earlier") + col("n")).alias("statement_no"),
            array_join(sort_array(collect_list(numbered_line))["line"], "\n").alias(
                "passage"
            ),
            collect_list(when(is_definition_candidate(line), numbered_line)).alias(
                "outline"
            ),
        )
        .withColumnRenamed("start", "line_no")
    )


def assemble_statements(
    dump_text: DumpText,
    lines_per_band: int = 2048,
    target_partition_bytes: int = 24 * 2**20,
) -> DumpText:
    """Merge each statement into a single ``line`` value, keeping its line feeds and its first line's number.

    A statement ends at the line containing its first unquoted semicolon, or is truncated at the next statement
    start or the end of the dump. ``statement_no`` numbers a dump's statements from 1, valid or not, across all tables.
    Lines that look like table definitions are ignored inside well-formed statements but kept inside malformed ones.
    Each task processes at most roughly ``target_partition_bytes`` of lines, regardless of the input size.
    """
    line = coalesce(
        regexp_substr("passage", lit(_STATEMENT_END_PATTERN)), "passage"
    ).alias("line")
    segments_df = _split_into_segments(
        dump_text, lines_per_band, target_partition_bytes
    )
    statements_df = materialize(
        segments_df.select("dump_path", "line_no", "statement_no", line, "outline"),
        "statements",
    )
    end_line_no = col("line_no") + regexp_count("line", lit("\n"))
    outline_df = (
        statements_df.filter("size(outline) > 0")
        .select(
            "dump_path",
            "outline",
            when(col("line").rlike(_WELL_FORMED_PATTERN), end_line_no).alias(
                "text_until"
            ),
        )
        .select("dump_path", "text_until", inline("outline"))
        .filter("text_until IS NULL OR line_no > text_until")
    )
    return DumpText(
        statements_df.drop("outline"),
        outline_df.drop("text_until"),
        dump_text.dump_format,
    )
