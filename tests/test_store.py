"""Tests for the run store, dump archive, keyed tables and run curation."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loadprism.plans import curation
from loadprism.run import SCHEMAS, Run, SchemaError
from loadprism.sources.dump_archive import DumpArchive
from loadprism.sources.dump_files import DumpTable
from loadprism.sources.keyed_table import KeyedTable
from loadprism.sources.store import RunStore
from tests.builders import (
    dump_lines,
    make_run,
    make_table,
    collect_rows,
    make_simple_dump,
    sorted_rows,
)

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def store(spark, tmp_path) -> RunStore:
    return RunStore(spark, str(tmp_path / "store"))


def test_rejects_writes_to_externally_owned_database_name(spark, store, small_run):
    store.register(
        make_table(spark, "db_name string, load_state string", [("hr", None)])
    )
    with pytest.raises(PermissionError, match="hr"):
        store.save_run("HR", small_run)
    with pytest.raises(PermissionError, match="hr"):
        store.save_table("Hr", "numbers", spark.range(1), "replace")
    assert collect_rows(store.catalog()) == [("hr", None)]


def test_archive_append_is_idempotent(spark, tmp_path):
    archive = DumpArchive(spark, str(tmp_path))
    dump_a, dump_b = (
        DumpTable(
            dump_lines(spark, {f"{label}.sql": make_simple_dump(label, 100)})
        ).text()
        for label in "AB"
    )
    assert [
        archive.append(*args)
        for args in ((dump_a, "first"), (dump_b, "second"), (dump_a, "first"))
    ] == [True, True, False]
    assert sorted_rows(archive.table("step").select("label")) == [("A",), ("B",)]


def test_append_and_replace_affect_only_target_run(spark, store):
    store.save_table("a", "numbers", spark.range(2), "append")
    store.save_table("b", "numbers", spark.range(1), "append")
    store.save_table("A", "numbers", spark.range(1), "append")
    assert sorted_rows(store.table("a", "numbers")) == [(0,), (0,), (1,)]
    store.save_table("a", "numbers", spark.range(0), "replace")
    assert store.table("a", "numbers").isEmpty()
    assert collect_rows(store.table("b", "numbers")) == [(0,)]
    assert store.unused_folders() == [
        store.versions.folder(1),
        store.versions.folder(3),
    ]


def test_supports_arbitrary_run_names(spark, store):
    names = ["", "007", "7", "it's \\ ${system:user.dir}", "a=b/ü 💳%41", "NULL"]
    sizes_df = make_table(
        spark, "run_name string, size int", [(name, len(name)) for name in names]
    )
    store.save_table_of_runs(sizes_df, "sizes", sizes_df, "replace")
    requested_names = [name.upper() for name in names if name != "7"]
    result_df = store.tables_of_runs(
        make_table(spark, "run_name string", zip(requested_names))
    ).read("sizes")
    assert sorted_rows(result_df) == sorted_rows(
        (name, len(name)) for name in requested_names
    )


def test_rejects_invalid_arguments(spark, store):
    store.save_table("a", "numbers", spark.range(1), "replace")
    with pytest.raises(SchemaError, match="has columns"):
        store.save_table("a", "numbers", spark.range(1).toDF("other"), "append")
    with pytest.raises(ValueError, match="mode"):
        store.save_table("a", "numbers", spark.range(1), "overwrite")
    with pytest.raises(ValueError, match="table name"):
        store.save_table("a", "../numbers", spark.range(1), "replace")
    with pytest.raises(LookupError, match="no table"):
        store.run("a")


def test_failed_write_preserves_existing_table(spark, store):
    store.save_table("a", "numbers", spark.range(1), "replace")
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('lost')) AS id"
    )
    with pytest.raises(JOB_FAILURE_ERRORS):
        store.save_table("a", "numbers", failing_df, "replace")
    assert collect_rows(store.table("a", "numbers")) == [(0,)]


def test_validation_stores_invalid_rows(small_run, store):
    summary = {
        row[0]: row[1:]
        for row in collect_rows(curation.validate_run(small_run, "a", store))
    }
    assert (len(summary), summary["step_bad_time"], summary["object_repeated"]) == (
        10,
        (12, 2),
        (8, 0),
    )
    invalid_df = store.table("a", curation.INVALID_ROWS_TABLE).filter(
        "check_name != 'step_bad_time'"
    )
    assert sorted_rows(invalid_df.select("check_name", "script_id", "tx_id")) == [
        ("object_bad_time", None, 20),
        ("script_never_ran", 3, None),
        ("tx_unknown_script", 9, 90),
    ]
    with pytest.raises(SchemaError, match="column url is missing"):
        curation.validate_run(
            Run(lambda name: small_run.table(name).drop("url")), "a", store
        )


def test_stratified_sample_keeps_complete_tx_and_ignores_row_order(spark, store):
    tx = [
        (tx_id, tx_id % 12, None if tx_id % 5 == 0 else 1) for tx_id in range(2400)
    ] + [(9000, 20, 0)]
    tables = {
        "scripts": [(script_id,) for script_id in [*range(11), 20, 21]],
        "tx": tx,
        "steps": [(row[0], step_id) for row in tx for step_id in range(row[0] % 3)],
        "requests": [(row[0], 1) for row in tx for _ in range(row[0] % 4)],
    }
    sampled_rows = curation.sample_run(
        make_run(spark, **tables), "sample", store
    ).collect()
    reordered_run = make_run(
        spark, **{name: rows[::-1] for name, rows in tables.items()}
    )

    assert sorted_rows(
        curation.sample_run(reordered_run, "again", store)
    ) == sorted_rows(map(tuple, sampled_rows))
    assert (
        len({row.tx_id for row in sampled_rows}) == len(sampled_rows) == 11 * 2 * 20 + 1
    )
    assert sum(row.weight for row in sampled_rows) == pytest.approx(2201)
    assert all(
        (row.n_steps, row.n_requests) == (row.tx_id % 3, row.tx_id % 4)
        for row in sampled_rows
    )
    assert (
        0.45
        < sum(row.tx_id for row in sampled_rows if row.tx_id < 2400) / 440 / 2400
        < 0.55
    )
    stratum = sorted(
        (row.tx_id, row.sample_no)
        for row in sampled_rows
        if row.script_id == 3 and row.successful
    )
    assert [sample_no for _, sample_no in stratum] == list(range(1, 21))
    sampled_run = store.run("sample")
    assert [sampled_run.table(name).count() for name in SCHEMAS] == [
        12,
        len(sampled_rows),
        sum(row.n_steps for row in sampled_rows),
        sum(row.n_requests for row in sampled_rows),
    ]


def test_keyed_table_upsert_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    expected = {}
    assert table.read().isEmpty()
    for updates in ({"a": 1, None: 1}, {"b": 2, None: 2}, {"a": 3}, {"a": 3}, {}):
        table.upsert(make_table(spark, schema, updates.items()))
        expected |= updates
        assert sorted_rows(table.read()) == sorted_rows(expected.items())
    assert table.unused_folders() == [
        table.versions.folder(version) for version in (1, 2, 3)
    ]
    assert all(
        "version=4" in path or "version=5" in path for path in table.read().inputFiles()
    )
    assert collect_rows(
        table.read(matching=make_table(spark, "key string", [("b",)]))
    ) == [("b", 2)]
