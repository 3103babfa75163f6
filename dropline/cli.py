"""Command-line entry points, for ``spark-submit`` or ``python -m dropline.cli``.

Batch jobs write their result as Parquet::

    python -m dropline.cli batch request_ingest --tables /data/tables --out /data/out/requests

A route runs continuously (or once over what is available, with ``--once``), publishing to
the route's topic folder, with rejects and audit beside it::

    python -m dropline.cli stream request --tables /data/tables --out /data/out/request \\
        --checkpoint /data/ckpt/request [--topic requests] [--start-us 1775001600000000] [--once]

The folder service watches the real folder of every route and publishes what arrives in it::

    python -m dropline.cli serve --routes /data/tables/ingest_routes.parquet --out /data/out/service \\
        [--broker host:port] [--unbroken <partitions of a topic>] [--every "1 minute"] [--once]

``--sink`` also publishes messages keyed by file name, to a folder or to ``kafka://host:port``.
"""

from __future__ import annotations

import argparse
import sys

from dropline.operators.messages import sink_for
from dropline.plans import payments, reports, routes
from dropline.sources import tables as S
from dropline.streaming.ingest import table_stream
from dropline.streaming.service import folder_service, run_service
from dropline.streaming.sources import capture_stream


def batch_jobs() -> dict:
    """Every batch job taking (spark, folder), by name."""
    jobs = {}
    for module in (payments, reports, routes):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    for helper in ("utc_micros", "ingest", "publish_all_routes", "RejectedFiles", "load_payments", "loaded_table"):
        jobs.pop(helper, None)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dropline")
    sub = parser.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run one batch job and write its result as Parquet")
    b.add_argument("job", choices=sorted(batch_jobs()))
    b.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    b.add_argument("--out", required=True)
    st = sub.add_parser("stream", help="run one route continuously")
    st.add_argument("route")
    st.add_argument("--tables", required=True, help="folder holding drop_files, fs_events and ingest_routes")
    st.add_argument("--out", required=True, help="folder for messages, rejects, audit and history")
    st.add_argument("--checkpoint", help="checkpoint folder (default: <out>/checkpoint)")
    st.add_argument("--topic", help="publish to this topic instead of the route's")
    st.add_argument("--start-us", type=int, help="watcher start time: skip files written before it")
    st.add_argument("--sink", help="publish keyed messages to this folder or kafka://host:port,...")
    st.add_argument("--max-files-per-trigger", type=int)
    st.add_argument("--once", action="store_true", help="process what is available, then stop")
    sv = sub.add_parser("serve", help="watch the drop folders of all routes and publish each new file's lines")
    sv.add_argument("--routes", required=True, help="table of routes (Parquet) with a dir_path each")
    sv.add_argument("--out", required=True, help="folder for each route's topics, rejects, audit, file states and checkpoint")
    sv.add_argument("--broker", help="publish to this broker (host:port,...) instead of a folder for each topic")
    sv.add_argument("--unbroken", type=int, metavar="PARTITIONS", help="never interleave two files within one of a topic's partitions")
    sv.add_argument("--every", default="1 minute", help="how often to look")
    sv.add_argument("--once", action="store_true", help="look once, then stop")
    args = parser.parse_args(argv)

    spark = _session()
    if args.mode == "batch":
        batch_jobs()[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    if args.mode == "serve":
        run_service(folder_service(spark, spark.read.parquet(args.routes), args.out, args.broker, args.unbroken), args.once, args.every)
        return 0
    rs = table_stream(spark, args.tables, args.route, S.ingest_routes(spark, args.tables), args.out,
                      sink=sink_for(args.sink) if args.sink else None,
                      start_us=args.start_us, topic=args.topic, checkpoint=args.checkpoint)
    query = rs.start(capture_stream(spark, args.tables, args.max_files_per_trigger),
                     available_now=args.once)
    query.awaitTermination()
    return 0


def _session():
    """The session spark-submit configured (local when run directly), with the SQL settings
    these jobs are tuned for."""
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("dropline").getOrCreate()
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.adaptive.enabled", "true"),
                       ("spark.sql.adaptive.skewJoin.enabled", "true")):
        spark.conf.set(key, value)
    return spark


if __name__ == "__main__":
    sys.exit(main())
