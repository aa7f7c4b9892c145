"""Test the CLI using the shared test SparkSession."""

from pathlib import Path

import pytest

from beltline import cli
from beltline.plans import history_sql
from beltline.streaming.job import MergingJob
from tests.builders import envelope, history_row, message, record, upload
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.discover_queries().keys()
        >= {"production_snapshot", "stall_risk"}
    )
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_result_to_parquet(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "supply_deficits", "--data", awkward.folder, "--output", output_path]
    )
    assert_same_rows(
        spark.read.parquet(output_path), awkward.sql(history_sql.SUPPLY_DEFICITS_SQL)
    )


def test_uploads_propagate_to_state_and_totals_tables(spark, world_of, destination):
    def build_target_args(suffix):
        target = destination.child(suffix)
        return ["--table", target.name, "--location", target.folder]

    uploads = [upload(1, [record(Product="New")])]
    dataset = world_of(metric_history=[history_row()], snapshot_exports=uploads)
    topic_args = [
        "--topic-folder",
        f"{destination.folder}/topic",
        "--starting-offsets",
        "earliest",
    ]
    cli.main(["load", "--data", dataset.folder, *build_target_args("history")])
    cli.main(["publish", *topic_args, *build_target_args("history")])
    cli.main(["ingest", *topic_args, *build_target_args("state")])
    cli.main(["stream", "game-totals", *topic_args, *build_target_args("totals")])
    products_df = spark.sql(f"SELECT product FROM {destination.name}_state")
    assert to_sorted_tuples(products_df) == [("Gear",), ("New",)]
    assert to_sorted_tuples(
        spark.sql(f"SELECT record_keys FROM {destination.name}_totals")
    ) == [(2,)]


def test_job_without_topic_reports_missing_option(destination):
    with pytest.raises(SystemExit, match="--topic-folder"):
        cli.main(
            ["ingest", "--table", destination.name, "--location", destination.folder]
        )


@pytest.mark.parametrize("name", cli.STREAM_JOBS)
def test_every_streaming_job_accepts_its_input_stream(
    spark, awkward, destination, name
):
    argv = [
        "--data",
        awkward.folder,
        "--topic-folder",
        awkward.tables.path("change_events"),
    ]
    argv += ["--table", destination.name, "--location", destination.folder]
    argv += ["--starting-offsets", "earliest"]
    args = cli.build_parser().parse_args(["stream", name, *argv])
    job, stream_df = cli.STREAM_JOBS[name](cli.Invocation(spark, args))
    assert (
        job.prepare(stream_df) if isinstance(job, MergingJob) else stream_df
    ).isStreaming


def test_spark_conf_and_schema_sample_are_passed_to_job(
    spark, destination, feed, monkeypatch
):
    captured_confs = []
    monkeypatch.setattr(
        cli, "build_session", lambda *args: captured_confs.append(args[2]) or spark
    )
    payload = envelope(record() | {"added": 7})
    feed.add("change_events", [message(0, payload)])
    (sample_path := Path(feed.tables.folder) / "sample.json").write_bytes(payload)
    argv = ["--table", destination.name, "--location", destination.folder]
    argv += ["--topic-folder", feed.tables.path("change_events"), "--conf", "a.b=c=d"]
    cli.main(
        [
            "ingest",
            *argv,
            "--starting-offsets=earliest",
            f"--columns-from={sample_path}",
        ]
    )
    assert captured_confs == [{"a.b": "c=d"}]
    assert to_sorted_tuples(destination.read().select("Product", "added")) == [
        ("Gear", 7)
    ]
