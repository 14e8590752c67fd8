"""Command line for the batch jobs.

    python -m tallyloom word-count  --src TEXT_DIR --dst OUT --dictionary DICT.parquet [--default 4]
    python -m tallyloom secondary-sort --src TSV_DIR --dst OUT [--outputs 2] [--quarantine DIR]
                                       [--keep-ties] [--tasks-per-output M]
    python -m tallyloom weather-clean  --src RAW_DIR --dst SEQ_DIR [--quarantine DIR]
    python -m tallyloom weather-sort   --src SEQ_DIR --dst SORTED_DIR [--outputs 3]

    python -m tallyloom report NAME --tables TABLE_DIR --out OUT_DIR
    python -m tallyloom report --list
    python -m tallyloom stream JOB --src LANDING_DIR --out OUT_DIR --checkpoint CK_DIR [--every "1 minute"]

Streaming jobs read the Parquet files that land in LANDING_DIR (schema of
the matching table) and run until stopped, or once over what is there when
``--every`` is not given.

The dictionary is a Parquet table with columns ``word STRING, bucket INT``.
A report reads ``<TABLE_DIR>/<table>.parquet`` and is written as Parquet.
Spark settings come from spark-submit or spark-defaults as usual.
"""

from __future__ import annotations

import argparse

from tallyloom.plans import jobs
from tallyloom.session import build_session


# Streaming jobs by name: the table whose rows land, and how to start the job.
STREAMS = {
    "word-count": "corpus_lines",
    "hot-words": "corpus_lines",
    "key-sums": "key_values",
    "weather-clean": "ncdc_lines",
    "weather-dedup": "ncdc_lines",
    "weather-daily-max": "ncdc_lines",
}


def run_stream(args) -> None:
    from tallyloom.sources.tables import SCHEMAS
    from tallyloom.streaming import jobs as S
    from tallyloom.streaming.sources import stream_parquet

    spark = build_session(app_name=f"tallyloom-stream-{args.name}")
    rows = stream_parquet(spark, args.src, SCHEMAS[STREAMS[args.name]])
    trigger = {"available_now": args.every is None, "processing_time": args.every}
    if args.name == "word-count":
        query = S.word_count_stream(rows, args.out, args.checkpoint, **trigger)
    elif args.name == "hot-words":
        query = S.hot_word_stream(rows, args.out, args.checkpoint, **trigger)
    elif args.name == "key-sums":
        query = S.key_sum_stream(rows, args.out, args.checkpoint, **trigger)
    elif args.name == "weather-clean":
        quarantine = args.quarantine or f"{args.out.rstrip('/')}-quarantine"
        query = S.weather_clean_stream(rows, args.out, quarantine, args.checkpoint, **trigger)
    elif args.name == "weather-dedup":
        query = S.weather_dedup_stream(rows, args.out, args.checkpoint, **trigger)
    else:
        query = S.weather_daily_max_stream(rows, args.out, args.checkpoint, **trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyloom")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="word counts routed to one sorted folder per dictionary bucket")
    wc.add_argument("--src", required=True)
    wc.add_argument("--dst", required=True)
    wc.add_argument("--dictionary", required=True)
    wc.add_argument("--default", type=int, default=None, help="bucket for words the dictionary lacks")
    ss = sub.add_parser("secondary-sort", help="person records de-duplicated and sorted into n outputs")
    ss.add_argument("--src", required=True)
    ss.add_argument("--dst", required=True)
    ss.add_argument("--outputs", type=int, default=2)
    ss.add_argument("--keep-ties", action="store_true", help="do not collapse equal (salary, age)")
    ss.add_argument("--quarantine", default=None)
    ss.add_argument("--tasks-per-output", type=int, default=1, help="tasks writing each output (a folder when > 1)")
    wcl = sub.add_parser("weather-clean", help="valid weather readings to SequenceFiles")
    wcl.add_argument("--src", required=True)
    wcl.add_argument("--dst", required=True)
    wcl.add_argument("--quarantine", default=None)
    au = sub.add_parser("archive-update", help="merge new weather text into a folder of ordered SequenceFiles")
    au.add_argument("--src", required=True)
    au.add_argument("--archive", required=True)
    au.add_argument("--outputs", type=int, default=3)
    au.add_argument("--quarantine", default=None)
    for job in (ss, wcl, au):
        job.add_argument("--on-error", choices=["fail", "drop"], default="fail", help="bad lines without a quarantine")
    ws = sub.add_parser("weather-sort", help="SequenceFiles to n globally ordered SequenceFiles")
    ws.add_argument("--src", required=True)
    ws.add_argument("--dst", required=True)
    ws.add_argument("--outputs", type=int, default=3)
    for job in (wcl, ws, au):
        job.add_argument("--codec", default="zlib", help="compression of the SequenceFiles")
    rp = sub.add_parser("report", help="run one report over the tables and write it as Parquet")
    rp.add_argument("name", nargs="?")
    rp.add_argument("--tables")
    rp.add_argument("--out")
    rp.add_argument("--list", action="store_true", help="print the report names")
    st = sub.add_parser("stream", help="run a streaming job over a landing folder of Parquet files")
    st.add_argument("name", choices=sorted(STREAMS))
    st.add_argument("--src", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--quarantine", default=None, help="bad lines of weather-clean")
    st.add_argument("--every", default=None, help="trigger interval; without it, process what is there and stop")
    args = parser.parse_args(argv)

    if args.job == "stream":
        run_stream(args)
        return
    if args.job == "report":
        from tallyloom.plans.catalog import REPORTS

        if args.list or not args.name:
            print("\n".join(sorted(REPORTS)))
            return
        if args.name not in REPORTS or not (args.tables and args.out):
            parser.error("report needs a known NAME, --tables and --out (see --list)")
        spark = build_session(app_name=f"tallyloom-{args.name}")
        REPORTS[args.name](spark, args.tables).write.mode("error").parquet(args.out)
        return

    spark = build_session(app_name=f"tallyloom-{args.job}")
    if args.job == "word-count":
        mapping = spark.read.schema("word STRING, bucket INT").parquet(args.dictionary)
        jobs.job_word_count(spark, args.src, args.dst, mapping, default=args.default)
    elif args.job == "secondary-sort":
        jobs.job_secondary_sort(
            spark,
            args.src,
            args.dst,
            n=args.outputs,
            dedup=not args.keep_ties,
            quarantine=args.quarantine,
            tasks_per_output=args.tasks_per_output,
            on_error=args.on_error,
        )
    elif args.job == "weather-clean":
        jobs.job_weather_clean(
            spark, args.src, args.dst, quarantine=args.quarantine, codec=args.codec, on_error=args.on_error
        )
    elif args.job == "archive-update":
        lines = jobs.scan_text_lines(spark, args.src)
        options = dict(quarantine=args.quarantine, codec=args.codec, on_error=args.on_error)
        jobs.update_archive(lines, args.archive, n=args.outputs, **options)
    else:
        jobs.job_weather_sort(spark, args.src, args.dst, n=args.outputs, codec=args.codec)


if __name__ == "__main__":
    main()
