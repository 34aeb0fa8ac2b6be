"""End-to-end CLI tests, from argument parsing to stored output. All pins are synthetic."""

import inspect
import json
import shlex
from datetime import date

import pytest

from feedclean.cli import build_parser, main
from feedclean.commands import COMMANDS
from feedclean.operators.cleaning import project_output
from feedclean.reports.reconcile import reconcile_serving_with_daily
from feedclean.sources.addresses import open_table
from feedclean.sources.tables import DayPartitionedTable
from tests.comparing import assert_matches_sql, assert_same_frames, collect_rows
from tests.rows import body


@pytest.fixture
def run(spark, tmp_path, awkward_dir, database_url):
    """Return a CLI runner that expands ``{out}``, ``{data}`` and ``{db}`` to test locations."""
    locations = {"out": tmp_path, "data": awkward_dir, "db": database_url}
    return lambda command: main(
        [arg.format(**locations) for arg in shlex.split(command)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: open_table(spark, str(tmp_path / name)).read()


@pytest.mark.parametrize("name", COMMANDS)
def test_command_help_includes_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert inspect.getdoc(COMMANDS[name])[:20] in capsys.readouterr().out


def test_loads_requests_into_database_and_daily_tables(
    run, spark, tmp_path, awkward_dir, database_url
):
    (tmp_path / "settings.json").write_text(json.dumps({"jdbc": {"numPartitions": 2}}))
    run(
        "feed --requests {data}/pin_requests.parquet --topic {out}/topic --rejects {out}/rejects"
        " --archive {out}/archive --set-aside {out}/set_aside --serving {db}#from_the_command_line"
        " --checkpoint {out}/progress --settings {out}/settings.json"
    )
    daily_table = DayPartitionedTable(spark, str(tmp_path / "daily"))
    run("daily --archive {out}/archive --table {out}/daily --run-date 2024-01-06")
    assert daily_table.days() == [date(2024, 1, 5)]
    run("catch-up --archive {out}/archive --table {out}/daily")

    serving_df = open_table(spark, f"{database_url}#from_the_command_line").read()
    assert_matches_sql(
        reconcile_serving_with_daily(serving_df, daily_table.read()),
        "feed_end_to_end",
        awkward_dir,
    )


def test_clean_applies_rule_table_to_records(run, stored, awkward_dir, capsys):
    run(
        "clean --records {data}/raw_pins.parquet --rule-table {data}/placeholder_rules.parquet"
        " --into {out}/clean"
    )
    assert "|row_no|" in capsys.readouterr().out
    assert_matches_sql(stored("clean"), "clean_by_rules", awkward_dir)


def test_clean_and_daily_commands_agree_on_single_record_files(
    run, spark, stored, tmp_path
):
    partition_dir = tmp_path / "archive/raw_data/year=2024/month=01/day=05"
    partition_dir.mkdir(parents=True)
    for name, unique_id in {"a_1": "a-1", "a_1_copy": "a-1", "b_2": "b-2"}.items():
        (partition_dir / f"{name}.json").write_text(body(unique_id=unique_id))

    run("clean --records {out}/archive/raw_data/*/*/*/*.json --into {out}/clean")
    assert stored("clean").count() == 2
    for name, command in {
        "a": "daily",
        "b": "daily-objects --damaged {out}/damaged",
    }.items():
        run(
            command
            + " --archive {out}/archive --run-date 2024-01-06 --table {out}/"
            + name
        )
        daily_df = DayPartitionedTable(spark, str(tmp_path / name)).read()
        assert_same_frames(project_output(daily_df), stored("clean"))


def test_archives_captures_and_reports_on_json_lines(run, stored, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [body(title="First"), body(index="cannot be read"), body(title="Last")]
    (tmp_path / "in/posted.json").write_text("\n".join(lines))
    run(
        "feed --requests {out}/in/*.json --topic {out}/topic --rejects {out}/rejects"
        " --archive {out}/archive --set-aside {out}/set_aside --checkpoint {out}/progress"
    )
    assert [row.failed_fields for row in stored("rejects").collect()] == ["index"]

    run(
        "capture --data-dir {out}/capture --archive {out}/archive --messages {out}/topic"
    )
    for name in ("pin_history", "topic_archive_reconcile"):
        run(f"plan --name {name} --data-dir {{out}}/capture --into {{out}}/{name}")
    versions_df = stored("pin_history").select("version_no", "title")
    assert sorted(collect_rows(versions_df)) == [(1, "First"), (2, "Last")]
    assert stored("topic_archive_reconcile").isEmpty()


def test_rejects_unknown_plan(run):
    with pytest.raises(ValueError, match="no plan 'missed_nights'"):
        run("plan --name missed_nights --data-dir {data}")


RECORDS_ARGS = "--records {data}/raw_pins.parquet"
TOPIC_ARGS = "--topic {data}/pin_messages.parquet --checkpoint {out}/progress"
OBJECTS_ARGS = "--objects {out}/objects"

# Each sequence of commands, run in order, populates the table {out}/t.
COMMAND_SEQUENCES = [
    ["serve --serving {out}/t " + TOPIC_ARGS],
    ["serve-resume --serving {out}/t " + TOPIC_ARGS],
    ["serve-bounded --passed {out}/t --horizon '3 days' " + TOPIC_ARGS],
    ["serve-latest --current {out}/t " + TOPIC_ARGS],
    ["copy-topic --copy {out}/t " + TOPIC_ARGS],
    ["dead-letters --usable {out}/u --dead-letters {out}/t " + TOPIC_ARGS],
    ["watch-volume --figures {out}/t " + TOPIC_ARGS],
    ["watch-placeholders --windows {out}/t " + TOPIC_ARGS],
    ["watch-resends --sessions {out}/t --gap-seconds 60 " + TOPIC_ARGS],
    ["watch-lateness --late {out}/t --marks {out}/m " + TOPIC_ARGS],
    [
        "watch-publishing --requests {data}/pin_requests.parquet --verdicts {out}/t"
        " --sightings {out}/s " + TOPIC_ARGS
    ],
    [
        "serve-takedowns --takedowns {data}/takedown_requests.parquet --serving {out}/t"
        " --barred {out}/b " + TOPIC_ARGS
    ],
    [
        "archive-and-clean --archive {out}/a --set-aside {out}/t --daily {out}/d "
        + TOPIC_ARGS,
        "erase --takedowns {data}/takedown_requests.parquet --archive {out}/a --daily {out}/d",
    ],
    [
        "redrive --rejected {data}/pin_requests.parquet --topic {out}/topic --unmended {out}/t"
        " --outcomes {out}/o"
    ],
    [
        "load-warehouse --pin-table {out}/p --tag-table {out}/g --link-table {out}/t --load-no 1 "
        + RECORDS_ARGS
    ],
    [
        "publish --requests {data}/pin_requests.parquet --topic {out}/topic --rejects {out}/t"
    ],
    [
        "archive --archive {out}/a --set-aside {out}/s " + TOPIC_ARGS,
        "backfill --archive {out}/a --table {out}/d",
        "show-days --table {out}/d",
        "scan --archive {out}/a --first-day 2024-01-01 --last-day 2024-01-05",
        "follow-archive --archive {out}/a --table {out}/t --checkpoint {out}/follower",
    ],
    [
        "append --serving {out}/s --load-id first " + RECORDS_ARGS,
        "upsert --serving {out}/s " + RECORDS_ARGS,
        "compact --table {out}/s",
        "repair --serving {out}/s",
        "show --table {out}/s",
        "summarize-served --served {out}/s --served-filter {out}/f",
        "export --serving {out}/s --target {out}/t",
    ],
    [
        "load-new --table {out}/t --first-day 2024-01-01 --last-day 2024-01-05 "
        + RECORDS_ARGS
    ],
    ["quarantine --quarantine {out}/t " + RECORDS_ARGS],
    ["summarize-days --summaries {out}/t " + RECORDS_ARGS],
    [
        "learn-categories --model {out}/m --report {out}/r --into {out}/p "
        + RECORDS_ARGS,
        "predict-categories --model {out}/m --into {out}/t " + RECORDS_ARGS,
    ],
    ["learn-tags --model {out}/m --report {out}/r --into {out}/t " + RECORDS_ARGS],
    [
        "replay-objects --topic {out}/topic --skipped {out}/s " + OBJECTS_ARGS,
        "upsert-objects --messages {out}/topic --store {out}/t --set-aside {out}/u "
        + OBJECTS_ARGS,
    ],
    ["compact-objects --target {out}/t --quarantine {out}/q " + OBJECTS_ARGS],
    ["refile-objects --corrected {out}/t " + OBJECTS_ARGS],
]


@pytest.mark.parametrize(
    "lines", COMMAND_SEQUENCES, ids=lambda lines: lines[0].split()[0]
)
def test_commands_populate_output_table(run, stored, tmp_path, lines):
    partition_dir = tmp_path / "objects/raw_data/year=2024/month=01/day=05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a_1.json").write_text(body())
    for line in lines:
        run(line)
    assert not stored("t").isEmpty()
