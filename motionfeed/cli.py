"""The command line: run stages of a deployment, or run one query on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from motionfeed.catalog import QUERIES
from motionfeed.config import Deployment
from motionfeed.plans.consume import consume_activity
from motionfeed.plans.deployment import run_streams
from motionfeed.plans.export import export_new_rows, export_table, merge_readings
from motionfeed.plans.ingest import ingest_activity
from motionfeed.plans.publish import publish_staged, stage_bodies
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sinks.warehouse import Warehouse, open_warehouse
from motionfeed.sources.tables import read_table
from motionfeed.sources.topics import open_topic
from motionfeed.streaming.control import run_for

STAGES = (
    "ingest",
    "stage",
    "publish",
    "republish",
    "consume",
    "export",
    "export_new",
    "merge",
)


class Stages:
    """Pipeline stages for a deployment. Each stream runs until its trigger completes or ``timeout`` seconds elapse."""

    def __init__(
        self, spark: SparkSession, deployment: Deployment, timeout: float | None
    ):
        self._spark = spark
        self._site = deployment
        self._timeout = timeout
        self._topic = deployment.topic and open_topic(
            deployment.topic.format, deployment.topic.options
        )

    def ingest(self) -> None:
        """Append newly landed sensor files to the sensor table."""
        deployment = self._site
        settings = self._site.stream("ingest")
        ingest_activity(
            self._spark,
            deployment.sensor_files,
            deployment.sensor_table,
            settings.checkpoint,
            name=settings.name,
            max_files=deployment.plan("ingest").max_files,
            trigger=settings.trigger,
            timeout=self._timeout,
        )

    def stage(self) -> None:
        """Overwrite the staging table with message bodies built from the geolocated files."""
        stage_bodies(
            self._spark,
            self._site.located_files,
            self._site.staging_table,
            self._site.table_format,
        )

    def publish(self, replay: bool = False) -> None:
        """Publish the staged message bodies that have not been published yet."""
        deployment = self._site
        settings = deployment.stream("publish")
        table_format = deployment.table_format
        max_files = deployment.plan("publish").max_files
        query = publish_staged(
            self._spark,
            deployment.staging_table,
            self._topic,
            settings,
            table_format,
            max_files,
            replay,
        )
        run_for(query, self._timeout)

    def republish(self) -> None:
        """Publish the whole staging table again."""
        self.publish(replay=True)

    def consume(self) -> None:
        """Append new topic messages to the readings table."""
        deployment = self._site
        settings = deployment.stream("consume")
        table_format = deployment.table_format
        plan = deployment.plan("consume")
        table = consume_activity(
            self._spark,
            self._topic,
            deployment.readings_table,
            settings,
            table_format,
            plan.start,
            plan.max_events,
        )
        run_for(table.query, self._timeout)

    def export(self) -> None:
        """Append the full readings table to the warehouse."""
        export_table(
            self._spark,
            self._site.readings_table,
            self._warehouse(),
            self._site.table_format,
        )

    def export_new(self) -> None:
        """Incrementally append readings not yet exported by this stage to an existing warehouse table."""
        deployment = self._site
        settings = deployment.stream("export")
        table_format = deployment.table_format
        run_for(
            export_new_rows(
                self._spark,
                deployment.readings_table,
                self._warehouse(),
                settings,
                table_format,
            ),
            self._timeout,
        )

    def merge(self) -> None:
        """Merge the readings table into the warehouse by id. This stage is idempotent."""
        readings = read_table(
            self._spark,
            self._site.readings_table,
            self._site.table_format,
            READING_SCHEMA,
        )
        merge_readings(readings, self._warehouse(), self._site.unmatched_table)

    def _warehouse(self) -> Warehouse:
        table = self._site.warehouse_table
        connection = self._site.warehouse
        columns = self._site.warehouse_columns
        return open_warehouse(
            self._spark,
            table,
            connection.format,
            connection.options,
            column_names=columns,
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return

    spark = (
        SparkSession.builder.appName("motionfeed")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "run":
        stages = Stages(spark, Deployment.load(args.config), args.timeout)
        for stage in args.stages:
            getattr(stages, stage)()
    elif args.command == "deploy":
        run_streams(spark, Deployment.load(args.config), args.keep_running)
    elif args.out:
        QUERIES[args.name](spark, args.data_dir).write.parquet(args.out)
    else:
        QUERIES[args.name](spark, args.data_dir).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motionfeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query_parser = subparsers.add_parser("query", help="run a query on a data folder")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name from `motionfeed list`"
    )
    query_parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with the tables, each as TABLE.parquet",
    )
    query_parser.add_argument(
        "--out",
        help="write the result to this new Parquet folder, instead of showing 20 rows",
    )

    deploy_parser = subparsers.add_parser(
        "deploy", help="run the streams of a settings file side by side"
    )
    deploy_parser.add_argument(
        "config", metavar="CONFIG", help="the deployment's TOML file"
    )
    deploy_parser.add_argument(
        "--keep-running",
        action="store_true",
        help="do not stop once all streams have caught up",
    )

    stages_help = "\n".join(
        f"  {name:10} {_get_docstring_summary(getattr(Stages, name))}"
        for name in STAGES
    )
    run_parser = subparsers.add_parser(
        "run",
        help="run stages of a deployment, in the order given",
        epilog=f"stages:\n{stages_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "config", metavar="CONFIG", help="the deployment's TOML file"
    )
    run_parser.add_argument("stages", nargs="+", choices=STAGES, metavar="STAGE")
    run_parser.add_argument(
        "--timeout", type=float, help="stop each stream after this many seconds"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
