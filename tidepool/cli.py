"""Run a batch job and write its result: ``python -m tidepool.cli JOB --data DIR --out PATH``."""

from __future__ import annotations

import argparse
import importlib

from tidepool.session import get_session
from tidepool.sinks.tables import write_table, write_text

MODULES = ["traffic", "ads", "marketing", "logins", "orders", "sensors", "words", "ingest",
           "shopping", "exports"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tidepool.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", required=True, help="output table (or text) folder")
    parser.add_argument("--text", help="write this one column as text files instead")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_session(master=args.master)
    result = find_job(args.job)(spark, args.data)
    if args.text:
        write_text(result, args.text, args.out)
    else:
        write_table(result, args.out)


if __name__ == "__main__":
    main()
