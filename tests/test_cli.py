"""End-to-end CLI tests, from raw messages to a report."""

import csv

from skyledger import cli
from skyledger.jobs import all_jobs
from tests.support.rows import START_S, envelope


def run(command):
    return cli.main(command.split())


def test_list_describes_every_job(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(all_jobs())


def test_clean_archive_compact_merge_backfill_and_report(spark, tmp_path, capsys):
    def write_jsonl_source(name, *lines):
        (tmp_path / name).mkdir()
        (tmp_path / name / "messages.jsonl").write_text("\n".join(lines))
        return f"jsonl:{tmp_path}/{name}"

    raw = write_jsonl_source("raw", envelope("A"), envelope("A"), envelope("B"), "{}")
    corrections = write_jsonl_source("corrections", envelope("B", temperature=9.0))
    next_day = write_jsonl_source(
        "next_day", envelope("C", observationTime=START_S + 86_400)
    )
    history = f"{tmp_path}/data/observation_history.parquet"
    stream_args = f"--until-drained --checkpoint {tmp_path}"
    commands = [
        f"clean --source {raw} --sink {tmp_path}/cleaned --start earliest {stream_args}/cleaning",
        f"archive --source {tmp_path}/cleaned --archive {tmp_path}/archive {stream_args}/archiving",
        f"compact --archive {tmp_path}/archive --history {history}",
        f"merge --source {corrections} --history {history}",
        f"backfill --source {next_day} --history {history} --first 2024-01-02 --last 2024-01-02",
        f"run latest_conditions --data {tmp_path}/data --output {tmp_path}/report --format csv",
        f"obsolete --history {history}",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    rows = [
        row
        for file in tmp_path.glob("report/*.csv")
        for row in csv.reader(file.read_text().splitlines())
    ]
    assert sorted((row[0], row[3]) for row in rows) == [
        ("A", "3.5"),
        ("B", "9.0"),
        ("C", "3.5"),
    ]
    assert capsys.readouterr().out.split() == [
        f"{history}/version=1/event_date=2024-01-01"
    ]
