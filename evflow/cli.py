"""Run any job as its own entry point.

    python -m evflow.cli sliding_top_urls --data-dir /data/events \
        --output /out/top_urls --param size_ms=10000 --param n=2

The job's result is written as Parquet (or shown with ``--show``).
Parameters are passed as ``name=value`` and parsed as int, float or text.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ["click_windows", "click_rows", "click_running", "lateness", "text", "feed",
               "patterns", "joins", "payments", "sinks"]


def find_job(name: str):
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"evflow.plans.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    from evflow.session import build_session
    spark = build_session(app_name=f"evflow-{args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    df = find_job(args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode(args.mode).parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
