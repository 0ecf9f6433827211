"""Load files, capture changes and stream them into the lake."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import capture, csv_load, csv_parse, lake_upkeep
from wakeline.operators.dead_letters import replay_letters
from wakeline.operators.decoding import flat_events, read_changes
from wakeline.operators.events import produce_events
from wakeline.operators.formats import AvroFormat, Format, JsonFormat, SelfDescribedJson
from wakeline.plans.index import discover_jobs
from wakeline.plans.job import LIVE
from wakeline.session import build_session
from wakeline.sources.archives import read_archive_folder
from wakeline.sources.catalog import DEFAULT_NAMESPACE, Namespace
from wakeline.sources.connectors import DeltaLake, KafkaTopics
from wakeline.sources.csv_files import read_csv_files, read_csv_folder
from wakeline.sources.database import Database
from wakeline.sources.lake import Lake, LakeTable
from wakeline.sources.registry import Registry, WritableRegistry
from wakeline.sources.topics import (
    TopicLog,
    stream_parquet,
    filter_topics,
    topic_to_table_name,
)
from wakeline.streaming.capture import publish_feed
from wakeline.streaming.flow import MESSAGE_FORMATS, LakeFlow, build_wire_format
from wakeline.streaming.ingest import consume_topic, route_topics
from wakeline.streaming.progress import Progress
from wakeline.workspace import scratch_scope

_KAFKA_PREFIX = "kafka://"

# The exit status of an erasure that has left the table clean, but not yet the storage.
EXIT_ERASURE_PENDING = 3


def _topics(spark: SparkSession, args: argparse.Namespace) -> TopicLog | KafkaTopics:
    if args.topics.startswith(_KAFKA_PREFIX):
        return KafkaTopics(spark, args.topics.removeprefix(_KAFKA_PREFIX))
    return TopicLog(spark, args.topics)


def _build_avro_format(spark: SparkSession, args: argparse.Namespace) -> AvroFormat:
    if not args.registry:
        sys.exit("Avro messages need a --registry")
    if args.derive_schemas:
        return AvroFormat(
            WritableRegistry(LakeTable(spark, args.registry)),
            decimals_as_text=args.decimals_as_text,
        )
    return AvroFormat(Registry.from_parquet(spark, args.registry))


def _format(
    spark: SparkSession, args: argparse.Namespace, read: Sequence[str] = ()
) -> Format:
    """The chosen message format, ready to write any topic and to ``read`` some."""
    if args.format == "avro":
        return _build_avro_format(spark, args)
    if args.format == "wrapped-json" and not args.columns:
        return SelfDescribedJson()
    declared = dict(args.columns)
    if undeclared := [
        topic_to_table_name(topic)
        for topic in read
        if topic_to_table_name(topic) not in declared
    ]:
        sys.exit(f"these messages need the --columns of {', '.join(undeclared)}")
    return JsonFormat(
        {topic: declared[topic_to_table_name(topic)] for topic in read},
        wrapped=args.format == "wrapped-json",
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> csv_load.Target:
    return (
        Database(spark, args.database)
        if args.database
        else Namespace(spark, args.namespace)
    )


def _build_load_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    accepted = (
        csv_parse.EXACT_RECORD_KINDS if args.exact else csv_parse.LENIENT_RECORD_KINDS
    )
    return {
        "target": _tables(spark, args),
        "reports": Lake(spark, args.reports),
        "accepted": accepted,
    }


def _read_archived_records(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Format]:
    records = filter_topics(TopicLog(spark, args.topics).records(), [args.topic])
    return records, _format(spark, args, [args.topic]).for_records(records)


def _print_counts(tables: Mapping[str, DataFrame]) -> None:
    for name, rows in tables.items():
        print(f"{name}: {rows.count()} rows")


def _print_unused_folders(table: LakeTable) -> None:
    for folder in table.unused_folders():
        print(folder)


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into typed, keyed tables named by their stems."""
    _print_counts(
        csv_load.load_files(
            read_csv_files(spark, args.files), **_build_load_options(spark, args)
        )
    )


def load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every CSV file below a folder into a table of its own."""
    files = read_csv_folder(spark, args.folder)
    _print_counts(
        csv_load.load_dataset_tree(
            files, prefix=args.prefix, **_build_load_options(spark, args)
        )
    )


def load_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV members of the zip archives in a folder."""
    archives = read_archive_folder(spark, args.folder)
    _print_counts(
        csv_load.load_archives(
            archives,
            prefix=args.prefix,
            allowed=args.allow,
            **_build_load_options(spark, args),
        )
    )


def files_to_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into keyed tables, and take those through topics into the lake. A retry doubles nothing."""
    tables = csv_load.load_files(
        read_csv_files(spark, args.files), **_build_load_options(spark, args)
    )
    connector = capture.Connector(args.prefix, args.db)
    lake = Lake(spark, args.lake)
    wire_format = build_wire_format(args.format, tables, connector, lake)
    flow = LakeFlow(
        tables,
        wire_format,
        connector,
        _topics(spark, args),
        lake,
        Progress(args.progress),
    )
    flow.send_snapshot()
    _print_counts(flow.arrived())


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every row of some catalog or database tables as a snapshot record."""
    source = _tables(spark, args)
    wire_format = _format(spark, args)
    now = datetime.now(UTC)
    tables = {name: source.read(name) for name in args.tables}
    connector = capture.Connector(args.prefix, args.db)
    messages = capture.encode_snapshots(
        tables, wire_format, connector, args.lsn, now, schema=args.namespace
    )
    _topics(spark, args).publish(messages)


def capture_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a database's change feed, a growing Parquet folder, as change topics."""
    connector = capture.Connector(
        args.prefix, args.db, args.schemas, args.tables, args.tombstones
    )
    feed = stream_parquet(spark, args.feed, spark.read.parquet(args.feed).schema)
    progress = Progress(args.progress, args.every)
    publish_feed(
        feed,
        _format(spark, args),
        connector,
        dict(args.images),
        _topics(spark, args),
        progress,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream change topics into one append-only lake table each."""
    topics = [f"{args.prefix}.{args.namespace}.{table}" for table in args.tables]
    lake = (DeltaLake if args.delta else Lake)(spark, args.lake)
    progress = Progress(args.progress, args.every)
    records = _topics(spark, args).stream(topics)
    route_topics(
        records,
        _format(spark, args, topics),
        topics,
        lake,
        progress,
        args.strict,
        args.by_day,
    )


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of application events as Avro, and show where they landed."""
    events = spark.read.parquet(args.events)
    quarantine = Lake(spark, args.reports).quarantine
    landed = produce_events(
        events,
        _build_avro_format(spark, args),
        _topics(spark, args),
        args.topic,
        quarantine,
        args.key,
    )
    if landed is not None:
        for partition_no, n_records in sorted(
            landed.groupBy("partition_no").count().collect()
        ):
            print(f"{args.topic}, partition {partition_no}: {n_records} records")


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the whole messages of a topic, changes or events, into a lake table, each once."""
    records = _topics(spark, args).stream([args.topic])
    lake = Lake(spark, args.lake)
    wire_format = _format(spark, args, [args.topic])
    progress = Progress(args.progress, args.every)
    consume_topic(
        records,
        wire_format,
        args.topic,
        flat_events,
        lake.table(args.table),
        lake.quarantine,
        progress,
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the quarantined Avro changes that the registry can now read into the lake."""
    lake = Lake(spark, args.lake)
    letters = (
        LakeTable(spark, args.dead_letters) if args.dead_letters else lake.quarantine
    )
    replay_letters(
        letters,
        _build_avro_format(spark, args),
        lake,
        label=datetime.now(UTC).isoformat(timespec="seconds"),
    )
    _print_counts({"still unreadable": letters.read_as("topic string")})


def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count a lake table and show some of its rows."""
    rows = LakeTable(spark, args.table).read()
    rows.show(args.rows)
    _print_counts({args.table: rows})


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a lake table's small files, and list the folders that it no longer needs."""
    table = LakeTable(spark, args.table)
    lake_upkeep.compact_files(table, args.file_mb * 2**20)
    _print_unused_folders(table)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a time range of a lake table from its topic, and list the folders that it no longer needs."""
    table = LakeTable(spark, args.table)
    lake_upkeep.backfill(
        table, *_read_archived_records(spark, args), args.topic, args.start, args.end
    )
    _print_unused_folders(table)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge the rows deleted at the source from a lake table. It fails until you delete the folders that it lists."""
    table = LakeTable(spark, args.table)
    changes = read_changes(*_read_archived_records(spark, args), [args.topic])
    if lake_upkeep.purge_deleted_rows(table, changes, LakeTable(spark, args.audit)):
        _print_unused_folders(table)
        print(
            "The erasure is pending: delete the listed folders and run it again.",
            file=sys.stderr,
        )
        sys.exit(EXIT_ERASURE_PENDING)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    job = discover_jobs()[args.job]
    options = {"out_dir": args.out_dir} | ({"deliveries": LIVE} if args.live else {})
    known = inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if name in known},
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_arguments(parsers: Mapping[Callable, argparse.ArgumentParser]) -> None:
    def add(name: str, commands: Sequence[Callable], **details) -> None:
        for command in commands:
            parsers[command].add_argument(name, **details)

    flag = {"action": "store_true"}
    pairs = {"nargs": "+", "type": _pair}
    loaders = (load_files, load_folder, load_archives, files_to_lake)
    datasets = (load_folder, load_archives)
    writers = (snapshot, capture_feed)
    readers = (ingest, consume, backfill, erase)
    streams = (capture_feed, ingest, consume)
    with_topics = (*writers, *readers, files_to_lake)

    add("files", (load_files, files_to_lake), nargs="+")
    add("folder", datasets)
    add(
        "--prefix",
        datasets,
        default=csv_load.DATASET_PREFIX,
        help="the start of every table name",
    )
    add(
        "--allow",
        [load_archives],
        nargs="+",
        metavar="MEMBER",
        help="load only members with these names or paths",
    )
    add(
        "--exact",
        loaders,
        **flag,
        help="quarantine short records instead of padding them",
    )
    add(
        "--reports",
        (*loaders, produce),
        required=True,
        help="a folder for quarantined records and other reports",
    )
    add("--namespace", (*loaders, snapshot, ingest), default=DEFAULT_NAMESPACE)
    add(
        "--database",
        (*loaders, snapshot),
        metavar="JDBC_URL",
        help="use a database's tables, not Spark's catalog",
    )

    add(
        "--topics",
        (*with_topics, produce),
        required=True,
        help=f"a topic log's folder, or {_KAFKA_PREFIX}HOST:PORT",
    )
    add(
        "--prefix",
        (*writers, ingest, files_to_lake),
        required=True,
        help="the first segment of every topic name",
    )
    add("--format", with_topics, choices=MESSAGE_FORMATS, default="avro")
    add(
        "--registry",
        (*writers, *readers, produce, replay),
        help="the Parquet table of registered Avro schemas",
    )
    add(
        "--derive-schemas",
        (*writers, produce),
        **flag,
        help="register Avro schemas made from the columns",
    )
    add(
        "--decimals-as-text",
        (*writers, produce),
        **flag,
        help="let derived schemas carry decimals as strings",
    )
    add(
        "--columns",
        readers,
        **pairs,
        metavar="TABLE=DDL",
        help="needed for bare JSON: 't=id bigint'",
    )
    add(
        "--db",
        (*writers, files_to_lake),
        default="data",
        help="the database name that the messages carry",
    )

    add("tables", (snapshot, ingest), nargs="+")
    add(
        "--lsn",
        [snapshot],
        type=int,
        default=0,
        help="the log position at which the tables were read",
    )
    add("feed", [capture_feed])
    add("--schemas", [capture_feed], nargs="+", default=[".*"], metavar="PATTERN")
    add(
        "--tables",
        [capture_feed],
        nargs="+",
        default=[".*"],
        metavar="PATTERN",
        help="matched against schema.table",
    )
    add("--images", [capture_feed], **pairs, required=True, metavar="TABLE=COLUMN")
    add(
        "--tombstones",
        [capture_feed],
        action=argparse.BooleanOptionalAction,
        default=True,
    )
    add("events", [produce])
    add("--key", [produce], default="id", help="the column that keys the events")
    add("--topic", (produce, consume, backfill, erase), required=True)

    add(
        "--lake",
        (ingest, consume, replay, files_to_lake),
        required=True,
        help="the folder that holds the lake tables",
    )
    add(
        "--progress",
        (*streams, files_to_lake),
        required=True,
        help="the folder in which a stream saves its progress",
    )
    add(
        "--every",
        streams,
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds', say",
    )
    add("--strict", [ingest], **flag, help="stop at an unreadable record")
    add("--by-day", [ingest], **flag, help="partition new tables by day of publishing")
    add("--delta", [ingest], **flag, help="write Delta tables; needs the Delta jars")
    add("table", [consume], help="the name of the lake table")
    add(
        "--dead-letters",
        [replay],
        help="their table's folder, if it is not the lake's quarantine",
    )

    add("table", (preview, compact, backfill, erase), help="the table's folder")
    add("--rows", [preview], type=int, default=5)
    add(
        "--file-mb",
        [compact],
        type=int,
        default=lake_upkeep.DEFAULT_FILE_BYTES // 2**20,
    )
    add(
        "--start",
        [backfill],
        type=datetime.fromisoformat,
        required=True,
        help="the first moment, in UTC",
    )
    add(
        "--end",
        [backfill],
        type=datetime.fromisoformat,
        required=True,
        help="the first moment to leave alone",
    )
    add(
        "--audit",
        [erase],
        required=True,
        help="the folder of the table that records the erased ids",
    )


def _add_job_arguments(job: argparse.ArgumentParser) -> None:
    jobs = dict(sorted(discover_jobs().items()))
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {each.__doc__.splitlines()[0]}" for name, each in jobs.items()
    )
    job.add_argument("job", choices=jobs, metavar="job")
    job.add_argument("data_dir")
    job.add_argument(
        "--out-dir", help="where the job keeps its tables, topics and progress"
    )
    job.add_argument(
        "--live",
        action="store_true",
        help="let a maintained result follow its input, not a replay",
    )
    job.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    job.add_argument("--rows", type=int, default=20)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action, derive_schemas=False, columns=[])
        return added

    moving = (
        load_files,
        load_folder,
        load_archives,
        files_to_lake,
        snapshot,
        capture_feed,
        ingest,
        produce,
        consume,
    )
    _add_arguments(
        {
            action: command(action)
            for action in (*moving, replay, preview, compact, backfill, erase)
        }
    )
    _add_job_arguments(command(run))
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    spark = spark or build_session(args.master, dict(args.conf))
    with scratch_scope(spark):
        args.action(spark, args)
