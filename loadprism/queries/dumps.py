"""Queries over ``dump_lines``, a table of the numbered lines of SQL dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import history, resent_dumps
from loadprism.plans import publish, suites
from loadprism.plans.ingest import quarantine_rejects
from loadprism.run import SCHEMAS, merge_schemas
from loadprism.sources import dump_definitions
from loadprism.sources.dump_files import DumpTable
from loadprism.sources.scratch import scratch_folder
from loadprism.sources.tables import read_table

_REQUIRED_COLUMNS = ", ".join(
    f"('{table}', '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in SCHEMAS.items()
    for field in schema
)
_FIELD = r"(?:NULL|-?[0-9]+(?:\.[0-9]+)?|''(?:[^''\\]|\\.|'''')*'')"
_WHITESPACE = r"[ \n]*"
_TUPLE = (
    rf"\({_WHITESPACE}{_FIELD}{_WHITESPACE}(?:,{_WHITESPACE}{_FIELD}{_WHITESPACE})*\)"
)
_INSERT_HEADER = rf"INSERT INTO `[^`]*`{_WHITESPACE}(\({_WHITESPACE}`[^`]*`{_WHITESPACE}(?:,{_WHITESPACE}`[^`]*`{_WHITESPACE})*\))?{_WHITESPACE}VALUES"
_PIVOT = ", ".join(
    f"any_value(content) FILTER (column_name = '{field.name}')::{field.dataType.simpleString()} AS {field.name}"
    for field in merge_schemas()
)

#: CTEs that parse the dumps into table ``definitions``, ``statements`` with any reject reason, and ``loaded`` rows.
PARSED_DUMPS_CTE = rf"""
needed (table_name, column_name, data_type) AS (VALUES {_REQUIRED_COLUMNS}),
boundaries AS (
    SELECT dump_path, line_no AS defined_at, regexp_extract(line, '^CREATE TABLE `([^`]*)`', 1) AS table_name,
           lead(line_no) OVER (PARTITION BY dump_path ORDER BY line_no) AS closed_at
    FROM dump_lines WHERE regexp_matches(line, '^(CREATE TABLE `[^`]*`|\))')),
declarations AS (
    SELECT dump_path, line_no, regexp_extract(line, '^ *`([^`]*)` *([A-Za-z]*)', ['name', 'type']) AS declared
    FROM dump_lines WHERE regexp_matches(line, '^ *`[^`]*`')),
definitions AS (
    SELECT b.dump_path, table_name, defined_at,
           coalesce(list(declared.name ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS names,
           list(lower(declared.type) ORDER BY line_no) AS types
    FROM boundaries b LEFT JOIN declarations d
         ON d.dump_path = b.dump_path AND line_no > defined_at AND line_no <= coalesce(closed_at, line_no)
    GROUP BY ALL),
inserts AS (
    SELECT *, regexp_extract(line, '^INSERT INTO `([^`]*)`', 1) AS table_name,
           regexp_full_match(line, '(?s){_INSERT_HEADER}{_WHITESPACE}{_TUPLE}{_WHITESPACE}(?:,{_WHITESPACE}{_TUPLE}{_WHITESPACE})*; *') AS has_form,
           regexp_extract_all(regexp_extract(line, '^{_INSERT_HEADER}', 1), '`([^`]*)`', 1) AS listed
    FROM dump_lines WHERE regexp_matches(line, '^INSERT INTO `({"|".join(SCHEMAS)})`')),
tuples AS (
    SELECT i.dump_path, line_no, i.table_name, if(len(listed) > 0, listed, names) AS layout,
           unnest(texts) AS tuple, generate_subscripts(texts, 1) AS tuple_no
    FROM (SELECT *, regexp_extract_all(regexp_replace(line, '^{_INSERT_HEADER}', ''), '(?s){_TUPLE}') AS texts
          FROM inserts WHERE has_form) i
    ASOF LEFT JOIN definitions d ON d.dump_path = i.dump_path AND d.table_name = i.table_name AND line_no > defined_at),
cut AS (SELECT * EXCLUDE (tuple), regexp_extract_all(tuple, '(?s){_FIELD}') AS fields FROM tuples),
cells AS (
    SELECT dump_path, line_no, tuple_no, table_name, column_name, data_type,
           CASE WHEN field IS NULL OR field = 'NULL' THEN NULL WHEN NOT starts_with(field, '''') THEN field
                ELSE coalesce(array_to_string([
                    CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                               WHEN '\b' THEN chr(8) WHEN '\0' THEN chr(0) WHEN '\Z' THEN chr(26)
                               ELSE regexp_replace(piece, '^[\\'']', '') END
                    FOR piece IN regexp_extract_all(field[2:-2], '(?s)\\.|''''|[^\\'']+')], ''), '') END AS content
    FROM (SELECT *, fields[list_position(layout, column_name)] AS field FROM cut JOIN needed USING (table_name))),
faults AS (
    SELECT dump_path, line_no, 1 AS fault FROM inserts WHERE NOT has_form
    UNION ALL SELECT dump_path, line_no, 2 FROM cut WHERE layout IS NULL
    UNION ALL SELECT dump_path, line_no, 3 FROM cut WHERE len(layout) <> len(fields)
    UNION ALL SELECT dump_path, line_no, 4 FROM cells
    WHERE data_type <> 'string' AND content IS NOT NULL AND (
        NOT regexp_full_match(content, '-?[0-9]+') OR try_cast(content AS BIGINT) IS NULL
        OR data_type = 'int' AND try_cast(content AS INT) IS NULL)),
statements AS (
    SELECT dump_path, line_no, table_name, ['syntax', 'no_columns', 'field_count', 'bad_value'][fault] AS reason, line
    FROM inserts LEFT JOIN (SELECT dump_path, line_no, min(fault) AS fault FROM faults GROUP BY dump_path, line_no)
    USING (dump_path, line_no)),
loaded AS (
    SELECT dump_path, line_no, tuple_no::INT AS tuple_no, table_name, {_PIVOT}
    FROM cells ANTI JOIN faults USING (dump_path, line_no) GROUP BY dump_path, line_no, tuple_no, table_name)"""

_SUITES_CTE = """
suites AS (
    SELECT *, lag(dump_path) OVER (PARTITION BY suite ORDER BY dump_path) AS base_path
    FROM (SELECT DISTINCT dump_path, regexp_extract(dump_path, '(?s)^(.*)/', 1) AS suite FROM dump_lines))"""


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statements that can't be loaded to a quarantine table, and return it."""
    return quarantine_rejects(
        DumpTable(read_dump_lines(spark, data_dir)), scratch_folder(spark, "quarantine")
    )


DUMP_REJECTS_SQL = (
    f"WITH {PARSED_DUMPS_CTE} SELECT * FROM statements WHERE reason IS NOT NULL"
)


def dump_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dump declares the columns required by the reports, with compatible types."""
    dumps = DumpTable(read_dump_lines(spark, data_dir))
    return dump_definitions.dump_schema_check(dumps.paths(), dumps.text())


DUMP_SCHEMA_CHECK_SQL = f"""
WITH {PARSED_DUMPS_CTE},
latest AS (SELECT * FROM definitions QUALIFY defined_at = max(defined_at) OVER (PARTITION BY dump_path, table_name)),
wanted AS (
    SELECT dump_path, unnest((SELECT list(needed) FROM needed), recursive := true)
    FROM (SELECT DISTINCT dump_path FROM dump_lines))
SELECT dump_path, table_name, column_name, list_position(names, column_name) AS column_no, types[column_no] AS sql_type,
       CASE WHEN names IS NULL THEN 'no_definition' WHEN column_no IS NULL THEN 'missing'
            WHEN data_type = 'string' AND regexp_matches(sql_type, '(char|text)$') THEN 'ok'
            WHEN data_type <> 'string' AND regexp_full_match(sql_type, '(tiny|small|medium|big)?int|integer') THEN 'ok'
            ELSE 'wrong_type' END AS status
FROM wanted LEFT JOIN latest USING (dump_path, table_name)"""


def run_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dumped run's step durations with those of the previous run in its suite."""
    return history.run_regression(read_dump_lines(spark, data_dir))


RUN_REGRESSION_SQL = f"""
WITH {PARSED_DUMPS_CTE}, {_SUITES_CTE},
times AS (
    SELECT dump_path, label, count(*) AS n, avg(time_active) AS avg_ms, quantile_disc(time_active, 0.95) AS p95_ms
    FROM loaded SEMI JOIN (SELECT * FROM loaded WHERE success = 1) USING (dump_path, tx_id)
    WHERE label IS NOT NULL AND time_active IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT DISTINCT s.dump_path, base_path, label
    FROM suites s JOIN times t ON t.dump_path IN (s.dump_path, base_path) WHERE base_path IS NOT NULL)
SELECT c.*, coalesce(own.n, 0) AS n, coalesce(base.n, 0) AS base_n, own.avg_ms, base.avg_ms AS base_avg_ms,
       own.p95_ms, base.p95_ms AS base_p95_ms, own.avg_ms / nullif(base.avg_ms, 0) AS avg_ratio
FROM compared c
LEFT JOIN times own ON own.dump_path = c.dump_path AND own.label = c.label
LEFT JOIN times base ON base.dump_path = c.base_path AND base.label = c.label"""


def error_history_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dumped run's errors as ``new``, ``ongoing``, ``back`` or ``gone`` against its suite's history."""
    return history.error_history_across_runs(read_dump_lines(spark, data_dir))


ERROR_HISTORY_ACROSS_RUNS_SQL = f"""
WITH {PARSED_DUMPS_CTE}, {_SUITES_CTE},
errors AS (
    SELECT suite, dump_path, err_msg, count(*) AS n FROM loaded JOIN suites USING (dump_path)
    WHERE err_msg IS NOT NULL GROUP BY ALL),
inherited AS (SELECT s.dump_path, err_msg, n FROM suites s JOIN errors e ON e.dump_path = base_path)
SELECT dump_path, err_msg, coalesce(own.n, 0) AS error_count, coalesce(inherited.n, 0) AS previous_count,
       CASE WHEN own.n IS NULL THEN 'gone' WHEN inherited.n > 0 THEN 'ongoing'
            WHEN EXISTS (SELECT 1 FROM errors e
                         WHERE e.suite = own.suite AND e.err_msg = own.err_msg AND e.dump_path < own.dump_path)
            THEN 'back' ELSE 'new' END AS status
FROM errors own FULL JOIN inherited USING (dump_path, err_msg)"""


def reconcile_resent_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each re-sent dump against the dump loaded for its run, returning added, removed and changed records."""
    return resent_dumps.reconcile_resent_dumps(
        DumpTable(read_dump_lines(spark, data_dir))
    )


RECONCILE_RESENT_DUMPS_SQL = f"""
WITH {PARSED_DUMPS_CTE},
pairs AS (
    SELECT dump_path, min(dump_path) OVER (PARTITION BY lower(left(string_split(dump_path, '/')[-1], -4))) AS base_path
    FROM (SELECT DISTINCT dump_path FROM dump_lines) QUALIFY dump_path != base_path),
base AS (SELECT p.*, l.* EXCLUDE (dump_path, line_no, tuple_no) FROM pairs p JOIN loaded l ON l.dump_path = base_path),
resent AS (SELECT p.*, l.* EXCLUDE (dump_path, line_no, tuple_no) FROM pairs p JOIN loaded l USING (dump_path)),
sides AS (
    SELECT 'base' AS side, * FROM base UNION ALL SELECT 'resent', * FROM resent
    UNION ALL SELECT 'same', * FROM (FROM base INTERSECT ALL FROM resent)),
counted AS (
    SELECT dump_path, base_path, table_name, if(table_name = 'scripts', script_id, NULL) AS script_id, tx_id, step_id,
           count(*) FILTER (side = 'base') AS n_base, count(*) FILTER (side = 'resent') AS n_resent,
           count(*) FILTER (side = 'same') AS n_same
    FROM sides GROUP BY 1, 2, 3, 4, 5, 6)
SELECT * EXCLUDE (n_base, n_resent, n_same),
       CASE WHEN n_base = 0 THEN 'added' WHEN n_resent = 0 THEN 'removed' ELSE 'changed' END AS status,
       n_base, n_resent, n_same
FROM counted WHERE n_base != n_same OR n_resent != n_same"""


def merge_suite_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each folder's dumps into one stored run with remapped ids, export its report and return the stored rows."""
    store, exports = publish.open_output(spark, scratch_folder(spark, "output"))
    runs = suites.merge_suite_runs(
        DumpTable(read_dump_lines(spark, data_dir)), store, exports
    )
    return suites.read_suite_rows(store, runs)


MERGE_SUITE_RUNS_SQL = f"""
WITH {PARSED_DUMPS_CTE}, {_SUITES_CTE},
numbered AS (
    SELECT suite, l.*,
           dense_rank() OVER (PARTITION BY suite, script_id IS NULL ORDER BY dump_path, script_id) AS script_no,
           dense_rank() OVER (PARTITION BY suite, tx_id IS NULL ORDER BY dump_path, tx_id) AS tx_no
    FROM loaded l JOIN suites USING (dump_path)),
firsts AS (
    SELECT * FROM numbered WHERE table_name = 'scripts' AND script_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dump_path, script_id ORDER BY line_no, tuple_no) = 1),
merged AS (
    SELECT *, if(script_name IS NULL, script_no, first(script_no) OVER (
        PARTITION BY suite, script_name ORDER BY dump_path, line_no, tuple_no)) AS merged_no
    FROM firsts)
SELECT n.* EXCLUDE (script_no, tx_no) REPLACE (
    if(n.script_id IS NULL, NULL, coalesce(merged_no, n.script_no)) AS script_id,
    if(n.tx_id IS NULL, NULL, n.tx_no) AS tx_id)
FROM numbered n LEFT JOIN merged m ON m.dump_path = n.dump_path AND m.script_id = n.script_id
WHERE n.table_name != 'scripts' OR n.line_no = m.line_no AND n.tuple_no = m.tuple_no AND merged_no = n.script_no"""
