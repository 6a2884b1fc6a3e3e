import pytest

from aidlens import cli
from aidlens.queries.series import COUNTY_POPULATION_SQL
from aidlens.sources.store import StoredTable
from aidlens.streaming.messages import overview_table
from tests.support import assert_matches_sql, assert_rows, write_parquet


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: aidlens {command}" in capsys.readouterr().out


def test_query_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        ["query", "county_population", odd_dir, "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), COUNTY_POPULATION_SQL, odd_dir
    )


def test_shows_and_exports_stored_table(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(77, 78))
    cli.main(["show", table.path])
    assert "77" in capsys.readouterr().out

    cli.main(["export", table.path, str(tmp_path / "parquet")])
    cli.main(["export", table.path, str(tmp_path / "csv"), "--kind", "csv"])
    cli.main(["export", table.path, "exported", "--kind", "catalog"])
    assert_rows(spark.read.parquet(str(tmp_path / "parquet")), [(77,)])
    assert_rows(spark.read.csv(str(tmp_path / "csv"), header=True), [("77",)])
    assert_rows(spark.table("exported"), [(77,)])


def test_stream_requires_explicit_labels(spark):
    with pytest.raises(ValueError, match="name them"):
        cli.main(["stream-messages", "inbox", "messages", "target", "--labels"])


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        "messages",
        [{"id": 1, "message": "Help", "genre": "news"}],
    )
    categories_path = write_parquet(
        tmp_path / "labels.parquet",
        "message_categories",
        [{"id": 1, "categories": "a-0;b-1"}],
    )
    options = ["--labels", "a", "b", "--state-partitions", "2"]
    cli.main(
        [
            "stream-overview",
            str(tmp_path / "inbox"),
            categories_path,
            str(tmp_path),
            *options,
        ]
    )
    assert_rows(
        overview_table(spark, str(tmp_path)).read(),
        [("news", "a", 1, 0), ("news", "b", 1, 1)],
    )
