"""Command-line jobs, for spark-submit or a scheduler.

    spark-submit --py-files airstate.zip -m airstate process --landing L --table T
    python -m airstate previous-hour --landing L --table T --index I --logical-time 2026-04-05T12:15
    python -m airstate index --landing L --index I
    python -m airstate late --table T --index I --start 2026-04-05T00 --end 2026-04-05T23
    python -m airstate backfill --landing L --table T --start 2026-04-05T00 --end 2026-04-05T23
    python -m airstate stream --landing L --table T --checkpoint C
    python -m airstate compact --table T --staging S
    python -m airstate publish --table T --zones Z

Paths may be any file system Spark and pyarrow can reach.  Times are UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys


def _time(text: str) -> dt.datetime:
    t = dt.datetime.fromisoformat(text)
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="airstate", description="ADS-B state table jobs")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("process", help="load every file under a landing folder")
    a.add_argument("--landing", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--lenient", action="store_true", help="do not fail a batch without time/states keys")
    a = sub.add_parser("previous-hour", help="load the hour before a logical time")
    a.add_argument("--landing", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--index", required=True, help="index of the landing zone, kept up by this command")
    a.add_argument("--logical-time", required=True, type=_time)
    a.add_argument("--margin-hours", type=int, default=1)
    a = sub.add_parser("index", help="index every file under a landing folder, for zones older than their index")
    a.add_argument("--landing", required=True)
    a.add_argument("--index", required=True)
    a = sub.add_parser("late", help="reload an inclusive range of hours with rows filed however late")
    a.add_argument("--table", required=True)
    a.add_argument("--index", required=True)
    a.add_argument("--start", required=True, type=_time)
    a.add_argument("--end", required=True, type=_time)
    a = sub.add_parser("backfill", help="reload an inclusive range of hours")
    a.add_argument("--landing", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--start", required=True, type=_time)
    a.add_argument("--end", required=True, type=_time)
    a.add_argument("--margin-hours", type=int, default=1)
    a = sub.add_parser("stream", help="keep the table current from arriving files (available-now run)")
    a.add_argument("--landing", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--max-files-per-trigger", type=int, default=5000)
    a = sub.add_parser("compact", help="rewrite a table in place with one file per hour, by way of a new staging folder")
    a.add_argument("--table", required=True)
    a.add_argument("--staging", required=True)
    a = sub.add_parser("publish", help="register the table and the analysis views, print row counts")
    a.add_argument("--table", required=True)
    a.add_argument("--zones", required=True, help="Parquet zones table")
    return p


def run(args, spark) -> dict:
    from airstate.plans import loads, rewrite, views
    from airstate.sources import landing_index, landing_zone
    from airstate.streaming import jobs as sjobs

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "process":
        loads.process_snapshots(spark, args.landing, args.table, strict=not args.lenient)
        return {"status": "loaded"}
    if args.command == "previous-hour":
        r = loads.previous_hour_load_from_zone(spark, args.landing, args.table, args.logical_time, args.index, args.margin_hours)
        return {"hour": r.hour.isoformat(), "n_rows": r.n_rows, "n_beyond_margin": r.n_beyond_margin}
    if args.command == "index":
        landing_index.index_files(landing_zone.scan_landing(spark, args.landing), args.index)
        return {"status": "indexed"}
    if args.command in ("backfill", "late"):
        if args.command == "late":
            rep = loads.load_late_rows(spark, args.index, args.table, args.start, args.end)
        else:
            rep = loads.backfill_hours_from_zone(spark, args.landing, args.table, args.start, args.end, args.margin_hours)
        rows = rep.collect()
        return {
            "loaded": sum(r["status"] == "loaded" for r in rows),
            "skipped": sum(r["status"] == "skipped" for r in rows),
            "n_rows": sum(r["n_rows"] for r in rows),
        }
    if args.command == "stream":
        hours = sjobs.stream_landing_load(spark, args.landing, args.table, args.checkpoint,
                                          max_files_per_trigger=args.max_files_per_trigger)
        return {"status": "caught up", "hours": len(hours)}
    if args.command == "compact":
        return {"n_rows": rewrite.compact_hours(spark, args.table, args.staging)}
    if args.command == "publish":
        out = views.publish_state_views(spark, args.table, args.zones)
        return {r["view_name"]: r["n_rows"] for r in out.collect()}
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"airstate-{args.command}").getOrCreate()
    print(json.dumps(run(args, spark)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
