"""Deliver customer profiles to an endpoint from the command line.

    python -m custrelay.deliver csv /data/exports/run-7 https://intake.example/customer /shared/delivery/run-7
    python -m custrelay.deliver resume /data/tables https://intake.example/customer /shared/delivery/run-8 --log /shared/delivery/log

``csv`` sends every row of a CSV folder with a header. ``resume`` sends the rows of
the table ``profile_exports`` that are not delivered yet, by the table
``delivery_attempts`` and the delivery log. Ledger and summary go to the last folder.
"""

from __future__ import annotations

import argparse

from custrelay.__main__ import build_session_from_submit
from custrelay.plans.pipelines import deliver_csv
from custrelay.plans.resume import resume_delivery
from custrelay.session import build_session, read_table
from custrelay.sources.http import RequestsTransport


def main(argv: list[str] | None = None, transport=RequestsTransport) -> dict:
    """Run one delivery and return the folders it wrote; ``transport`` makes a sender from endpoint and time-out."""
    parser = argparse.ArgumentParser(prog="python -m custrelay.deliver", description=__doc__.splitlines()[0])
    parser.add_argument("what", choices=["csv", "resume"])
    parser.add_argument("source", help="CSV folder, or the folder of tables")
    parser.add_argument("endpoint")
    parser.add_argument("work_dir", help="new folder for the ledger and the summary")
    parser.add_argument("--log", help="delivery log, needed to resume")
    parser.add_argument("--timeout", type=float, default=10.0, help="seconds to wait for an answer")
    parser.add_argument("--concurrency", type=int, default=1, help="requests in flight per task")
    parser.add_argument("--master", default=None, help="Spark master (default: the submitting environment's)")
    args = parser.parse_args(argv)
    if args.what == "resume" and not args.log:
        parser.error("resume needs --log")
    spark = build_session(args.master) if args.master else build_session_from_submit(200)
    send = transport(args.endpoint, timeout=args.timeout)
    if args.what == "csv":
        return deliver_csv(spark, args.source, send, args.work_dir, concurrency=args.concurrency)
    exports, attempts = (read_table(spark, args.source, t) for t in ("profile_exports", "delivery_attempts"))
    return resume_delivery(spark, exports, attempts, send, args.log, args.work_dir, concurrency=args.concurrency)


if __name__ == "__main__":
    main()
