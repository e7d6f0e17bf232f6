from pathlib import Path

import pytest

from tests.support.rows import (
    at,
    event_line,
    export,
    fields,
    log_entry,
    response,
    collect_sorted_tuples,
    write,
    write_parquet,
)
from tidemark.cli import main
from tidemark.queries.scenario import DESTINATION, SOURCE, SYNC_START
from tidemark.sources import tables

MIGRATION_ARGS = (
    f"--source {SOURCE} --destination {DESTINATION} --path {{out}}/destination"
)
FIELDS_JSON = fields({"n": 1})


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``{out}`` and ``{table}`` placeholders to paths."""

    def run_command(line, data_dir=tmp_path):
        paths = {path.stem: path for path in Path(data_dir).glob("*.parquet")}
        exit_code = main(
            [arg.format(out=tmp_path, **paths) for arg in line.split()], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_migration_end_to_end(spark, run, tmp_path):
    paths = ["a/scanned", "a/live", "a/lost"]
    rows_by_table = {
        tables.SCAN_RESPONSES: [response(1, "a/scanned", at(-5), FIELDS_JSON)],
        tables.CHANGE_EVENTS: [write(1, "a/live", at(5), FIELDS_JSON)],
        tables.SOURCE_DOCS: export(SOURCE.prefix, dict.fromkeys(paths, FIELDS_JSON)),
        tables.SINK_LOGS: [
            log_entry(1, at(6), "MIGRATION_METRIC: doc_count source=live op=WRITE")
        ],
    }
    for table, rows in rows_by_table.items():
        write_parquet(Path(table.path_in(tmp_path)), table.schema, rows)
    verify_args = "--source-docs {source_docs} --dest-docs {out}/destination"
    write_args = "--source-docs {source_docs} --path {out}/destination"

    inputs = (
        f"--scan {{scan_responses}} --feed {{change_events}} --sync-start {SYNC_START}"
    )
    assert (
        run(f"migrate {MIGRATION_ARGS} {inputs} --every 0.2 --until-caught-up")[0] == 0
    )
    assert "backfill|WRITE" in run("status --path {out}/destination")[1]
    run(
        "watch throughput --input {out}/destination/log --output {out}/panels --parquet {out}/rates"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rates")), "op", "n"
    ) == [("WRITE", 1)]
    assert "backfill_applied" in run("timeline --path {out}/destination")[1]
    assert run(f"verify {verify_args} --output {{out}}/check") == (
        1,
        "1 differing documents\n",
    )
    assert "a/lost" in run("show --store {out}/check --table differences")[1]
    assert "create" in run(f"repair {write_args}")[1]
    assert "/rows" in run("compact --path {out}/destination")[1]
    assert (
        run(f"verify {verify_args} --mode hash --strict --output {{out}}/check")[0] == 0
    )

    finalize_cmd = (
        f"finalize {write_args} --logs {{sink_logs}} --report {{out}}/report.txt"
    )
    assert run(f"{finalize_cmd} --now 2026-03-10T08:11:00Z")[0] == 1
    assert (
        "recent live changes"
        in run(f"finalize {write_args} --report {{out}}/report.txt")[1]
    )
    assert run(f"{finalize_cmd} --now 2999-01-01T00:00:00Z")[0] == 0
    assert run("retarget --path {out}/destination") == (0, "0 documents rewritten\n")
    run("export --docs {out}/destination --parquet {out}/final")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "final")), "fields_json"
        )
        == [(FIELDS_JSON,)] * 3
    )


def test_adopt_then_backfill_and_sync_reports_extra_documents(run, tmp_path):
    for table, database in (
        (tables.SOURCE_DOCS, SOURCE),
        (tables.DEST_DOCS, DESTINATION),
    ):
        rows = export(database.prefix, {f"a/{table.name}": FIELDS_JSON})
        write_parquet(Path(table.path_in(tmp_path)), table.schema, rows)
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "1.jsonl").write_text(
        event_line("a/event", "2026-03-10T09:00:00Z")
    )

    run(f"adopt {MIGRATION_ARGS} --dest-docs {{dest_docs}}")
    assert (
        run(f"backfill {MIGRATION_ARGS} --export {{source_docs}}")[1]
        == "1 documents written\n"
    )
    run(f"sync {MIGRATION_ARGS} --event-files {{out}}/events --sync-start {SYNC_START}")
    run("cleanup --path {out}/destination")
    report = "report --source-docs {source_docs} --dest-docs {out}/destination --report {out}/r.txt"
    assert run(report)[0] == 1
    extra_paths = [
        line.split()[1] for line in (tmp_path / "r.txt").read_text().splitlines()[-2:]
    ]
    assert extra_paths == ["a/dest_docs", "a/event"]


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("ingest-events --event-lines {event_lines}", "changes"),
        ("load-requests --requests {op_requests}", "quarantine"),
        ("metrics --logs {sink_logs}", "unusable_lags"),
        ("dashboard --logs {sink_logs} --points {metric_points}", "panels"),
        ("watch lag --input {sink_logs}", "mean_lag"),
        ("watch probes --input {probe_polls}", "probes"),
        ("lag-report --cycles {probe_cycles} --polls {probe_polls}", "warnings"),
        (
            "verify-at --scan {scan_responses} --feed {change_events} --collection parcels "
            f"--read-time 2026-03-10T10:25:00Z --sync-start {SYNC_START} --report {{out}}/r.txt",
            "differences",
        ),
    ],
)
def test_command_writes_non_empty_table(run, awkward_dir, store, line, table):
    run(f"{line} --output {store.root}", awkward_dir)
    assert not store.read(table).isEmpty()


def test_batch_backfill_after_streaming_backfill_writes_no_documents(run, awkward_dir):
    run(f"backfill {MIGRATION_ARGS} --scan-folder {{scan_responses}}", awkward_dir)
    second_run = run(
        f"backfill {MIGRATION_ARGS} --scan {{scan_responses}}", awkward_dir
    )
    assert second_run == (0, "0 documents written\n")


def test_query_and_snapshot_print_rows(run, awkward_dir):
    assert "top_docs" in run(f"query root_collections --data {awkward_dir}")[1]
    snapshot = (
        "snapshot --scan {scan_responses} --feed {change_events} --read-time "
        + SYNC_START
    )
    assert "parcels/" in run(snapshot, awkward_dir)[1]


@pytest.mark.parametrize(
    "line",
    [
        f"backfill --destination {DESTINATION} --path d --scan s",
        f"backfill {MIGRATION_ARGS}",
        f"sync {MIGRATION_ARGS} --feed f --sync-start soon",
        "verify --source-docs s --output o",
        "snapshot --scan s --feed f --read-time 2026-03-10",
        "verify --source-docs s --dest-docs d --output o --mode diff --shards 1,100",
        "cleanup",
        "cleanup --path {out}/nowhere",
    ],
)
def test_missing_or_invalid_options_exit_with_code_2(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
