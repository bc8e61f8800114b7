import csv
import json
from pathlib import Path
from unittest.mock import create_autospec

import pytest

from boardsift import cli
from boardsift.cli import _COMMANDS, main
from boardsift.sources.stored import read_stored_table
from tests.support import BASE_DATE, detail, posting_html, search, values, write_tables

# All dependencies that the CLI commands delegate to.
CLI_DEPENDENCIES = """
    Tables StoredTable read_stored scan_captures on_dates current_records backfill daily ingest main_table
    posting_index reports retirement uploads versions distinct_counts walls alerts link_loads postings sessions
    wall_rates stream_main_table
""".split()
REQUIRED_OPTIONS = {
    option: f"{option} x"
    for option in (
        "--output",
        "--source",
        "--table",
        "--checkpoint",
        "--store",
        "--history",
    )
}


@pytest.mark.parametrize("command", [name for name in _COMMANDS if name != "query"])
def test_command_calls_job_with_arguments_matching_signature(command, monkeypatch):
    mocks = {name: create_autospec(getattr(cli, name)) for name in CLI_DEPENDENCIES}
    mocks["Tables"].return_value.spark = None
    for name, mock in mocks.items():
        monkeypatch.setattr(cli, name, mock)
    options = " ".join(
        (REQUIRED_OPTIONS | {"model": "walls"}).get(option, "")
        for option in _COMMANDS[command][1].split()
    )
    main([command, *options.split()], spark=object())
    assert any(mock.mock_calls for name, mock in mocks.items() if name != "Tables")


def test_cli_pipeline_end_to_end(spark, tmp_path, capsys):
    captures = [search("/cook-1"), detail("/cook-1", posting_html(' "A", B'))]
    data = write_tables(
        tmp_path / "data", captures=captures, searches=[{"keyword": "cook", "pages": 1}]
    )
    out = tmp_path / "out"
    for command_line in (
        f"ingest --source {data}/captures.parquet --output {out}",
        f"store-postings --data {data} --input captures={out}/captures --dates {BASE_DATE} --output {out}",
        f"daily-run --data {data} --output {out}",
        f"merge-runs --input past_postings={out}/postings --output {out}",
        f"export-documents --input past_postings={out}/postings --output {out}/tree/site",
        f"report-documents --documents {out}/tree --keep-reposts --output {out}",
        f"report-documents --documents {out}/documents --installation site --output {out}",
        f"export-sheets --table {out}/main --output {out}/sheets",
        f"compact --table {out}/document_reports",
        f"show --table {out}/document_reports --save {out}/sheet --save-as csv",
        f"query search_requests {data}",
    ):
        main(command_line.split(), spark)
    assert values(read_stored_table(spark, f"{out}/main"), "link") == ["/cook-1"]
    for folder in ("documents", "tree/site"):
        assert (
            json.loads((out / folder / "job-run-20240310-cook.json").read_text())["0"][
                "link"
            ]
            == "/cook-1"
        )
    with next(Path(out, "sheet").glob("*.csv")).open(newline="") as csv_file:
        assert [
            (row["company"], row["descriptions"]) for row in csv.DictReader(csv_file)
        ] == [(' "A", B', "Soup\n")]
    assert "jobs.example.com" in capsys.readouterr().out
