"""Run one job from the command line.

    python -m visitlens JOB DATA_DIR [--show N] [--parquet OUT] [--cores C]

DATA_DIR holds ``web_sessions.parquet`` (and ``session_exports.parquet`` /
``campaign_scenarios.parquet`` for the jobs that read them). The result is shown, or
written as Parquet with ``--parquet``. ``python -m visitlens --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from visitlens.plans import analysis, evaluation, exports, features, journeys, models, preparation, reports, tuning
from visitlens.streaming import daily_kpis

MODULES = (reports, journeys, features, evaluation, exports, models, analysis, tuning, preparation)


def jobs() -> dict:
    """The ``(spark, data_dir)`` jobs the plan modules declare in ``JOBS``, by name."""
    found = {name: getattr(mod, name) for mod in MODULES for name in mod.JOBS}
    found["streaming_daily_kpis"] = daily_kpis.streaming_daily_kpis
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m visitlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--parquet", help="write the result here instead of showing it")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is configured")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from visitlens.session import local_session

    spark = local_session(args.cores)
    df = registry[args.job](spark, args.data_dir)
    if args.parquet:
        df.write.mode("overwrite").parquet(args.parquet)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
