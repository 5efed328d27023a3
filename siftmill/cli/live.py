"""Streaming jobs that process files as they arrive in a directory."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from siftmill.cli.arguments import CommandRegistry, make_argument
from siftmill.streaming import changelog, documents, error_windows, inbox, orders
from siftmill.streaming.runner import StreamConfig

commands = CommandRegistry()

STREAMS = {
    "order-inbox": inbox.start,
    "order-dedup": orders.start_dedup,
    "running-totals": orders.start_running_totals,
    "hourly-sales": orders.start_hourly_sales,
    "error-windows": error_windows.start,
    "product-changes": changelog.start,
    "order-documents": documents.start,
    "order-bundles": partial(documents.start, bundles=True),
}


@commands.add(
    make_argument("name", choices=list(STREAMS)),
    make_argument("source", help="folder in which files arrive"),
    make_argument(
        "output", help="folder for the stream's tables, reports and progress"
    ),
    make_argument(
        "--interval",
        help="keep running, for example '1 minute'; else stop when caught up",
    ),
    make_argument("--files-per-batch", type=int),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    stream_config = StreamConfig(args.interval, args.files_per_batch)
    STREAMS[args.name](
        spark, args.source, args.output, pace=stream_config
    ).awaitTermination()
