import pytest

from cabclock.cli import main
from cabclock.models.store import load_metrics
from cabclock.operators.advice import ADVICE_COLUMNS, ANSWER_COLUMNS
from cabclock.plans import cleaning_sql, loading_sql, serving_sql
from cabclock.plans.catalog import QUERIES
from cabclock.sources.tables import Table
from cabclock.sources.trip_files import HEADER
from tests.helpers import assert_matches_sql
from tests.odd_tables import VALID_CSV_LINE


@pytest.fixture
def run(spark, small_data, output, monkeypatch):
    monkeypatch.setattr("cabclock.cli.build_session", lambda settings: spark)
    return lambda command: main(
        [arg.format(data=small_data, out=output) for arg in command.split()]
    )


def test_builds_advice_and_streaming_answers_from_logs(
    spark, small_data, output, run, capsys
):
    run("update-lookups {out}/lookups --geocodes {data}/geocode_replies.parquet")
    run("update-lookups {out}/lookups --distances {data}/distance_replies.parquet")
    run("import-model {data}/forest_nodes.parquet {out}/store/models/first --name live")
    run(
        "advise {data}/trip_requests.parquet {out}/lookups {out}/store/models/first {out}/batch"
    )
    advice_df = Table(spark, f"{output}/batch/advice").read().select(*ADVICE_COLUMNS)
    assert_matches_sql(advice_df, serving_sql.DEPARTURE_ADVICE, small_data)

    timezone_args = "--server-zone UTC --city-zone Asia/Tokyo"
    run(
        "ask here there {out}/lookups {out}/store/models/first --at 2024-03-01T20:00 "
        + timezone_args
    )
    assert "|no_origin|2024-03-02 05:00:00|" in capsys.readouterr().out

    run("promote-model {out}/store first")
    run(
        "stream-answers {data}/trip_requests.parquet {out}/lookups {out}/store {out}/stream"
    )
    answers_df = Table(spark, f"{output}/stream/answers").read().select(*ANSWER_COLUMNS)
    assert_matches_sql(answers_df, serving_sql.ANSWERS, small_data)


def test_trains_model_from_meter_records(spark, output, run, capsys):
    run("prepare-trips {data}/meter_records.parquet {out}/prepared")
    run(
        "train-model {out}/prepared/trips {out}/model --by-header --trees 5 --depths 0,4"
    )
    assert "haversine_dist" in capsys.readouterr().out
    metrics = load_metrics(spark, f"{output}/model")
    assert (metrics["num_trees"], metrics["max_depth"]) == (5, 4)


def test_jobs_read_merged_history_with_corrections(spark, small_data, output, run):
    run("store-history {data}/trips.parquet {out}/history")
    run("merge-history {data}/meter_records.parquet {out}/history")
    sql = f"SELECT trip_id, min_duration FROM ({loading_sql.MERGED_HISTORY}) WHERE min_duration > 0"
    for command in ("show", "compact"):
        run(command + " {out}/history")
        run("clean-trips {out}/history {out}/clean")
        cleaned_df = (
            Table(spark, f"{output}/clean").read().select("trip_id", "min_duration")
        )
        assert_matches_sql(cleaned_df, sql, small_data)


def test_loads_only_valid_csv_lines_into_history(spark, tmp_path, output, run, capsys):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, VALID_CSV_LINE, "no trip"]))
    run(f"ingest-files {tmp_path}/*.csv {{out}}/loaded")
    with pytest.raises(ValueError, match="name one of them"):
        run("store-history {out}/loaded {out}/history")
    run("store-history {out}/loaded/trips {out}/history")
    assert [
        row.trip_id for row in Table(spark, f"{output}/history").read().collect()
    ] == [7]
    run(f"infer-types {tmp_path}/*.csv")
    assert "timestamp" in capsys.readouterr().out


def test_runs_query_by_name(spark, small_data, output, run):
    run("query trip_column_profile {data} --output {out}")
    assert_matches_sql(
        Table(spark, output).read(), cleaning_sql.COLUMN_PROFILE, small_data
    )
    with pytest.raises(SystemExit, match="Choose from"):
        run("query misspelt {data}")


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
