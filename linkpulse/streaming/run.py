"""Launch the continuous click job.

    spark-submit --packages <spark-sql-kafka> --py-files linkpulse.zip linkpulse/streaming/run.py \\
        --brokers broker:9092 --output /shared/clicks --checkpoint /shared/clicks-checkpoint
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from linkpulse.session import build_session
from linkpulse.sinks import postgres_writer
from linkpulse.sources import kafka_message_stream, read_message_stream
from linkpulse.streaming.job import CLICK_TIMES, ClickStreamJob


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job until it is stopped, or with ``--once`` until it has read all there is."""
    parser = argparse.ArgumentParser(description="Log clicks and keep running totals per link.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka servers to read the click topic from")
    source.add_argument("--files", help="folder in which Parquet files with messages arrive")
    parser.add_argument("--topic", default="click_events")
    parser.add_argument("--output", required=True, help="shared folder for the click log and totals")
    parser.add_argument("--checkpoint", required=True, help="shared folder for the progress of the stream")
    parser.add_argument("--totals", help="Parquet table of existing totals to go on from")
    parser.add_argument("--click-time", choices=CLICK_TIMES, default="event")
    parser.add_argument("--stop-at-rejected", action="store_true", help="stop at a message that fails decoding")
    parser.add_argument("--database", metavar="URL", help="JDBC URL of a PostgreSQL database to keep the totals in")
    parser.add_argument("--table", default="click_totals", help="table of the database, keyed on short_id")
    parser.add_argument("--database-option", action="append", default=[], metavar="NAME=VALUE", help="connection property, such as user or driver")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(arguments)

    spark = build_session()
    messages = kafka_message_stream(spark, args.brokers, args.topic) if args.brokers else read_message_stream(spark, args.files)
    options = dict(option.split("=", 1) for option in args.database_option)
    write_totals = postgres_writer(args.database, args.table, options) if args.database else None
    job = ClickStreamJob(spark, args.output, totals_text=spark.read.parquet(args.totals) if args.totals else None,
                         click_time=args.click_time, stop_at_rejected=args.stop_at_rejected,
                         write_totals=write_totals)
    if args.once:
        job.run_available(messages, args.checkpoint)
    else:
        job.start(messages, args.checkpoint)
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
