"""Tests for the CLI. Each command reuses the shared test SparkSession."""

from __future__ import annotations

import pytest

from loadprism import cli
from tests.builders import make_simple_dump, write_dumps

pytestmark = pytest.mark.usefixtures("spark")


def test_check_ingest_reconcile_and_validate_produce_complete_results(tmp_path, capsys):
    dumps = {f"{i}.sql": [] for i in range(10)}
    dumps |= {
        "nightly.sql": make_simple_dump("", 100),
        "resent/nightly.sql": make_simple_dump("", 101),
    }
    input_dir = write_dumps(tmp_path / "drop", dumps)
    output_dir = str(tmp_path / "output")

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out.replace(" ", "")

    def read_csv_lines(subdir: str) -> list[str]:
        return [
            line
            for path in tmp_path.glob(f"output/{subdir}/*/*.csv")
            for line in path.read_text().splitlines()[1:]
        ]

    assert "no_definition:228" in run_cli("check", input_dir, output_dir)
    assert len(
        read_csv_lines("checks")
    ) == 228 and "nightly.sql,tx,tx_id,,,no_definition" in read_csv_lines("checks")
    assert "duplicate:1\nloaded:11" in run_cli("ingest", input_dir, output_dir)
    assert len(
        read_csv_lines("ingests")
    ) == 12 and "nightly.sql,nightly,loaded,1,1,1,1" in read_csv_lines("ingests")
    assert "changed:1" in run_cli("reconcile", input_dir, output_dir)
    assert "|step_no_label|1|1|" in run_cli("validate", "nightly", output_dir)
