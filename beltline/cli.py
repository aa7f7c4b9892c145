"""The command line: run a ready-made query, or a job that keeps lasting tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beltline.capacity.export import SnapshotExport
from beltline.chain import run_chain
from beltline.history.loading import HistoryLoad
from beltline.plans import capacity, changes, history, learning, streams, supply
from beltline.session import build_session
from beltline.sources.lake import DEFAULT_SHARDS, Destination
from beltline.sources.tables import TableFolder
from beltline.sources.topics import FolderTopic, KafkaTopic, Topic, read_change_stream
from beltline.streaming.alerts import (
    BaselineDrops,
    ShortageAlerts,
    compute_output_baselines,
)
from beltline.streaming.archives import DeduplicatedHistory, RawArchive
from beltline.streaming.captures import CaptureThrottle, FamilyCapacity
from beltline.streaming.current_state import (
    CountedState,
    CurrentState,
    MirroredState,
    ingest_current_state,
)
from beltline.streaming.dashboards import GameTotals, PlaySessions, ProductionWindows
from beltline.streaming.exports import (
    ExportLatency,
    ExportState,
    union_snapshot_observations,
)
from beltline.streaming.job import StreamJob
from beltline.streaming.publishing import publish_changes
from beltline.streaming.sample_table import SampleTable

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Every public function of the query modules, by name."""
    return {
        name: function
        for module in (capacity, changes, history, streams, supply, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Invocation:
    """The parsed arguments, turned into the objects that jobs take when a job asks for them."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @property
    def tables(self) -> TableFolder:
        """The input tables."""
        if self.args.data is None:
            raise SystemExit("this job reads input tables: give --data")
        return TableFolder(self.spark, self.args.data)

    @property
    def destination(self) -> Destination:
        """Where the job writes."""
        return Destination(self.spark, self.args.table, self.args.location)

    @property
    def shards(self) -> int:
        """Into how many parts game totals and capture lookups are split."""
        return self.args.shards

    @property
    def topic(self) -> Topic:
        """The change topic."""
        args = self.args
        if args.topic_folder and not args.brokers:
            return FolderTopic(args.topic_folder, args.batch_size)
        if args.brokers and args.topics and not args.topic_folder:
            return KafkaTopic(args.brokers, args.topics, args.batch_size)
        raise SystemExit(
            "name the topic with either --brokers and --topics, or --topic-folder"
        )

    def messages(self) -> DataFrame:
        """The stream of change messages."""
        checkpoint = self.destination.checkpoint
        return read_change_stream(
            self.spark, self.topic, checkpoint, self.args.starting_offsets
        )

    def stream(self, table: str) -> DataFrame:
        """An input table as a stream."""
        return self.tables.stream(table, self.args.batch_size)


STREAM_JOBS: dict[str, Callable[[Invocation], tuple[StreamJob, DataFrame]]] = {
    "mirrored-state": lambda run: (MirroredState(run.destination), run.messages()),
    "counted-state": lambda run: (CountedState(run.destination), run.messages()),
    "raw-archive": lambda run: (RawArchive(run.destination), run.messages()),
    "deduplicated-history": lambda run: (
        DeduplicatedHistory(run.destination),
        run.messages(),
    ),
    "production-windows": lambda run: (
        ProductionWindows(run.destination),
        run.messages(),
    ),
    "play-sessions": lambda run: (PlaySessions(run.destination), run.messages()),
    "game-totals": lambda run: (
        GameTotals(run.destination, run.shards),
        run.messages(),
    ),
    "shortage-alerts": lambda run: (ShortageAlerts(run.destination), run.messages()),
    "baseline-drops": lambda run: (
        BaselineDrops(
            run.destination, compute_output_baselines(run.tables["metric_history"])
        ),
        run.messages(),
    ),
    "export-state": lambda run: (
        ExportState(run.destination),
        run.stream("snapshot_exports"),
    ),
    "export-latency": lambda run: (
        ExportLatency(run.destination),
        union_snapshot_observations(run.stream("snapshot_exports"), run.messages()),
    ),
    "capture-throttle": lambda run: (
        CaptureThrottle(run.destination),
        run.stream("game_states"),
    ),
    "family-capacity": lambda run: (
        FamilyCapacity(run.destination, run.tables, run.shards),
        run.stream("machines"),
    ),
}


def _query(run: Invocation) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result = discover_queries()[run.args.name](run.spark, run.tables.folder)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show()


def _export(run: Invocation) -> None:
    """Export snapshots of the captures as JSON documents."""
    export = SnapshotExport(run.destination)
    export.archive_snapshots(run.tables)
    export.publish_current()


def _load(run: Invocation) -> None:
    """Append uploaded documents to a history table, which starts from the dump."""
    loader = HistoryLoad(run.destination)
    loader.start_from(run.tables["metric_history"])
    loader.load(run.tables["snapshot_exports"])


def _publish(run: Invocation) -> None:
    """Publish the rows of a history table made by 'load' to the change topic."""
    rows = HistoryLoad(run.destination).stream()
    progress = run.destination.child("publisher")
    publish_changes(rows, run.topic, progress, run.args.every).awaitTermination()


def _ingest(run: Invocation) -> None:
    """Keep the current-state table from the topic; with --data, load the history dump first."""
    args = run.args
    if args.columns_from is not None:
        if args.data is not None:
            raise SystemExit("the history dump has fixed columns: leave out --data")
        (sample,) = run.spark.read.text(args.columns_from, wholetext=True).first()
        job = SampleTable(run.destination, sample, args.on_conflict)
        job.start(run.messages(), args.every).awaitTermination()
        return
    if args.data is not None:
        CurrentState(run.destination).bootstrap(run.tables["metric_history"])
    ingest_current_state(
        run.topic,
        run.destination,
        args.starting_offsets,
        args.every,
        args.on_conflict,
        args.sample,
    ).awaitTermination()


def _stream(run: Invocation) -> None:
    """Run one of the other streaming jobs."""
    job, stream = STREAM_JOBS[run.args.job](run)
    job.start(stream, run.args.every).awaitTermination()


def _chain(run: Invocation) -> None:
    """Run captures through exports, history and change events into the current state."""
    run_chain(run.tables, run.destination)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--data", help="folder with the input tables as <name>.parquet")
    inputs.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    inputs.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting, such as spark.sql.catalogImplementation=hive for lasting names",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--table", required=True, help="catalog name, such as telemetry.state"
    )
    output.add_argument(
        "--location", required=True, help="folder for the tables and checkpoint"
    )

    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument("--brokers", help="Kafka brokers, separated by commas")
    topic.add_argument("--topics", help="Kafka topics, separated by commas")
    topic.add_argument(
        "--topic-folder", help="a folder of Parquet files in place of Kafka"
    )
    topic.add_argument(
        "--starting-offsets", default="latest", help="earliest or latest (default)"
    )
    topic.add_argument(
        "--every", help="keep running at an interval such as '30 seconds'"
    )
    topic.add_argument(
        "--batch-size", type=int, help="most messages, or files, per batch"
    )

    parser = argparse.ArgumentParser(prog="beltline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        parents = [inputs, *shared]
        command = commands.add_parser(name, help=action.__doc__, parents=parents)
        command.set_defaults(action=action)
        return command

    query = add(_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result as Parquet")
    for action in (_export, _load, _chain):
        add(action, output)
    add(_publish, output, topic)
    ingest = add(_ingest, output, topic)
    ingest.add_argument(
        "--on-conflict", choices=("newest", "incoming"), default="newest"
    )
    schema = ingest.add_mutually_exclusive_group()
    schema.add_argument(
        "--sample", help="infer the envelope schema from the messages in this file"
    )
    schema.add_argument(
        "--columns-from", help="store every field of the one message in this file"
    )
    stream = add(_stream, output, topic)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="partitions of state"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or else the one on the command line."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    spark = build_session(f"beltline {args.command}", args.local_cores, dict(args.conf))
    args.action(Invocation(spark, args))
