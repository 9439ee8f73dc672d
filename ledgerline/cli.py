"""Command line: run a batch report, or keep one of the streaming jobs running.

    python -m ledgerline report status_board --tables /data/landing --out /data/reports/board
    python -m ledgerline incident-job --tables /data/landing --out /shared/incident-job
    python -m ledgerline board-job --tables /data/landing --out /shared/board --catch-up

``--tables`` is the folder holding the landed tables as ``<table>.parquet``. Without
``--out`` a report is printed; with it, the report is written as the next version of the
table at ``--out`` (earlier versions are kept). Streaming jobs run with the 15-second trigger until
stopped, or with ``--catch-up`` read what is there and stop; rerunning with the same
``--out`` resumes from the checkpoints.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from ledgerline.plans import (
    arrivals, board, classifier, demand, entries, followup, forecast, health, incidents, landing, lateness, ridership, stations, trains,
    waits, weather,
)
from ledgerline.session import build_session
from ledgerline.streaming import incidents as incident_streams
from ledgerline.streaming import transit as transit_streams
from ledgerline.streaming.runner import CATCH_UP, PROCESSING_TRIGGER
from ledgerline.sinks.tables import write_table
from ledgerline.tables import read_table, table_stream_path

MODULES = [incidents, stations, arrivals, entries, weather, demand, board, landing, forecast, classifier, followup, health, lateness,
           ridership, trains, waits]


def report_functions() -> dict:
    """Public report functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "base"):
                    found[name] = fn
    return found


def print_rows(df: DataFrame) -> None:
    """Print all rows, tab-separated under a header, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one batch report")
    rep.add_argument("name", choices=sorted(report_functions()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    jobs = {"incident-job": "land parsed calls and keep the hourly and daily incident reports",
            "board-job": "keep the station board current, and print it whenever it changes"}
    for job, text in jobs.items():
        cmd = sub.add_parser(job, help=text)
        cmd.add_argument("--tables", required=True)
        cmd.add_argument("--out", required=True)
        cmd.add_argument("--catch-up", action="store_true")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (before the command)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "report":
        df = report_functions()[args.name](spark, args.tables)
        if args.out:
            print(write_table(df, args.out))
        else:
            print_rows(df)
        return
    trigger = CATCH_UP if args.catch_up else PROCESSING_TRIGGER
    if args.command == "incident-job":
        codes = read_table(spark, args.tables, "disposition_codes")
        incident_streams.run_incident_job(spark, table_stream_path(args.tables, "call_feed"), codes, args.out, trigger)
        print_rows(incident_streams.incident_reports(spark, args.out))
    elif args.catch_up:
        transit_streams.run_board_changelogs(spark, args.tables, args.out)
        print_rows(transit_streams.board_from_changelogs(spark, args.out).orderBy("board_position"))
    else:
        transit_streams.run_board(spark, args.tables, args.out, lambda board: print_rows(board.orderBy("board_position")))
