"""Run a batch job from the command line and write its result as Parquet.

    python -m vigil JOB BASE OUT [--master local[8]] [--param NAME=VALUE ...]
    spark-submit -m vigil ...      (or any launcher that runs this module)

``JOB`` is a job name such as ``order_rewards`` or ``location_alerts_closed``
(``python -m vigil --list`` prints them), ``BASE`` the folder holding the
landed topic tables and ``OUT`` the output folder.  Parameters are passed to
the job as keyword arguments; integers and floats are converted.
"""

from __future__ import annotations

import argparse
import inspect

from vigil.plans import alerts, contacts, geo, ingest, rewards, watch
from vigil.session import build_session

_MODULES = (ingest, rewards, alerts, watch, geo, contacts)


def jobs() -> dict:
    """Batch jobs by name: public functions taking ``(spark, base, ...)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base"]):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vigil", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when run directly")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return
    if not (args.job and args.base and args.out):
        parser.error("JOB, BASE and OUT are required")
    fn = jobs()[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master or "local[*]")
    result = fn(spark, args.base, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
