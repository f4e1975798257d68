"""Run one job from the command line and show or save its result.

    python -m tidecast plans.seasonal.holdout_forecast_accuracy /path/to/tables --show 20
    python -m tidecast plans.market.portfolio_var /path/to/tables --out /path/to/result

The job is named by its module path under ``tidecast`` and function name.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence


def resolve(name: str):
    """The job function ``tidecast.<module path>.<function>``."""
    module, _, func = name.rpartition(".")
    if not module or not module.startswith("plans."):
        raise SystemExit(f"name a job as plans.<module>.<function>, not {name!r}")
    job = getattr(importlib.import_module(f"tidecast.{module}"), func, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func!r} in tidecast.{module}")
    return job


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidecast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans.<module>.<function>, e.g. plans.sales.yearly_totals")
    parser.add_argument("data_dir", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    from tidecast.session import build_session
    spark = build_session(app_name="tidecast", master=args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
