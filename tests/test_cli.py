"""Tests for the command-line interface."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tieout import StoredTable, TablePair, cli
from tieout.operators import reports
from tieout.plans.config import read_table_pairs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def reconcile_command(tmp_path, **pair) -> list[str]:
    config = tmp_path / "pairs.json"
    config.write_text(json.dumps([{"name": "applications", "key": "app_ref", **pair}]))
    return ["reconcile", str(config), "--output-dir", str(tmp_path / "reports")]


def test_exit_code_indicates_whether_tables_differ(tiny_dir, tmp_path, capsys):
    source = f"{tiny_dir}/legacy_applications.parquet"
    assert cli.main(reconcile_command(tmp_path, source=source, target=source)) == 0
    assert "applications: passed" in capsys.readouterr().out

    rule = {
        "column": "assets",
        "derive_from": "income",
        "mapping": {"assets_amount": "assets_amount"},
        "any_not_null": ["assets_amount"],
    }
    target = {"path": f"{tiny_dir}/target_applications.parquet", "format": "parquet"}
    pair = {"source": source, "target": target, "rules": [rule], "mode": "lenient"}
    assert cli.main(reconcile_command(tmp_path, **pair)) == 1
    assert "rule derive:" in capsys.readouterr().out


def test_schema_error_is_reported_as_usage_error(tiny_dir, tmp_path, capsys):
    table = f"{tiny_dir}/portfolios.parquet"
    with pytest.raises(SystemExit, match="2"):
        cli.main(reconcile_command(tmp_path, source=table, target=table))
    assert "lacks the key column app_ref" in capsys.readouterr().err


def test_runtime_failure_is_not_reported_as_mismatch(tmp_path):
    missing_path = str(tmp_path / "absent")
    assert (
        cli.main(reconcile_command(tmp_path, source=missing_path, target=missing_path))
        == 2
    )


def test_example_config_parses():
    accounts, postings = read_table_pairs(
        Path(__file__).parents[1] / "examples" / "pairs.json"
    )
    assert (accounts.rules[0].column, postings.source.format) == ("assets", "csv")


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in cli.available_jobs() if f"**`{name}`**" not in job_docs
    ] == []


def test_rejects_path_traversal_in_pair_name():
    with pytest.raises(ValueError, match="name of a folder"):
        TablePair("../elsewhere", "source", "target", "id")


def test_jobs_are_listed_and_run_by_name(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "validate_migration\n    One lenient verdict" in capsys.readouterr().out
    assert (
        cli.main(["run", "migrate_accounts", tiny_dir, "--output-dir", str(tmp_path)])
        == 0
    )
    assert "n_assets" in StoredTable(spark, str(tmp_path / "result")).read().columns
    assert "branch_code" in StoredTable(spark, str(tmp_path)).read().columns


def test_num_partitions_is_passed_to_pairs_and_jobs(
    spark, tiny_dir, tmp_path, monkeypatch
):
    source = f"{tiny_dir}/legacy_applications.parquet"
    audit_spy = Mock(wraps=reports.audit)
    monkeypatch.setattr(reports, "audit", audit_spy)
    for configured, expected in ((0, 5), (3, 3)):
        command = reconcile_command(
            tmp_path, source=source, target=source, num_partitions=configured
        )
        assert cli.main([*command, "--num-partitions", "5"]) == 0
        assert audit_spy.call_args.kwargs == {"num_partitions": expected}

    options = ["--output-dir", str(tmp_path), "--num-partitions", "2"]
    assert cli.main(["run", "record_validation_run", tiny_dir, *options]) == 0
    assert StoredTable(spark, str(tmp_path)).read().first().num_partitions == 2
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "migrate_accounts", tiny_dir, *options])


def test_superseded_directories_are_listed_but_not_deleted(spark, tmp_path, capsys):
    for _ in range(3):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    assert cli.main(["superseded", str(tmp_path)]) == 0
    [oldest] = map(Path, capsys.readouterr().out.split())
    assert oldest.name.startswith("0000000000-full") and oldest.exists()
