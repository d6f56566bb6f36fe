"""Test that each CLI command runs its job."""

import pytest

from tallyfold.cli import main
from tallyfold.plans.activity_store import ActivityStore
from tallyfold.queries.catalog import QUERIES
from tests.support import to_multiset, write_text_files

RANGE_ARGS = ["--range", "2015-01-01", "2015-12-31T00:00"]


@pytest.fixture
def inbox(tmp_path):
    return write_text_files(tmp_path / "inbox", {"a": ["c\ts\tu\t1", "c\ts\tu\t2"]})


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == [*QUERIES]


def test_query_prints_or_saves_result(spark, awkward_dir, tmp_path, capsys):
    main(["query", "inline_table", "--data", awkward_dir])
    assert "senior" in capsys.readouterr().out
    main(["query", "keyed_sum", "--data", awkward_dir, "--save", f"{tmp_path}/sums"])
    saved_df = spark.read.parquet(f"{tmp_path}/sums")
    assert to_multiset(saved_df) == to_multiset(
        QUERIES["keyed_sum"](spark, awkward_dir)
    )


def test_city_report_accepts_baseline_option(spark, inbox, tmp_path):
    main(
        [
            "city-report",
            "--input",
            inbox,
            "--baseline",
            "9",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        [(1, "c", 9), (2, "c", 2)]
    )


def test_validation_sets_exit_code(spark, inbox, tmp_path):
    assert main(["validate-files", "--input", inbox]) == 0
    write_text_files(tmp_path / "inbox", {"b": ["too short"]})
    assert main(["validate-files", "--input", inbox]) == 1


@pytest.mark.parametrize(
    "command", ["city-export", "ingest-files", "load-city-totals", "stream-city-report"]
)
def test_text_file_commands_write_output(spark, inbox, tmp_path, command):
    assert main([command, "--input", inbox, "--output", f"{tmp_path}/out"]) == 0
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    "command",
    [
        ["people-and-sales", *RANGE_ARGS, "--threshold", "1"],
        ["load-sales"],
        ["upsert-counts"],
        ["upsert-sales"],
        ["stream-reports"],
        ["stream-city-totals"],
        ["stream-daily-totals"],
        ["stream-people"],
        ["stream-growth", *RANGE_ARGS],
    ],
    ids=lambda command: command[0],
)
def test_table_commands_write_output(spark, awkward_dir, tmp_path, command):
    assert main([*command, "--data", awkward_dir, "--output", f"{tmp_path}/out"]) == 0
    assert list((tmp_path / "out").rglob("part-*"))


def test_batch_bytes_splits_backlog_into_micro_batches(spark, awkward_dir, tmp_path):
    main(
        [
            "stream-people",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--batch-bytes",
            "1",
        ]
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_sql_and_correction_commands_on_text_files(spark, tmp_path):
    # Synthetic test data.
    files = {"a": ["c\ts\tu\t5", "c,s,v,1"], "b": ["c\ts\tu\t 9"], "c": ["c\ts\tu\t5"]}
    inbox = write_text_files(tmp_path / "inbox", files)
    store_dir = f"{tmp_path}/store"
    statement = (
        "SELECT sum_latest_per_key(user_id, cnt, line_order) AS total FROM activity"
    )
    assert (
        main(["sql", statement, "--input", inbox, "--save", f"{tmp_path}/total"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/total").first().total == 5

    assert main(["withdraw-resent", "--input", inbox, "--output", store_dir]) == 0
    assert (
        main(
            [
                "replay-quarantine",
                "--output",
                store_dir,
                "--repair",
                "replace(line,',','\t')",
            ]
        )
        == 0
    )
    assert ActivityStore(spark, store_dir).totals().first().total == 10
