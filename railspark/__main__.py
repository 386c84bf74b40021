"""Command line: run one job over a folder of Parquet tables.

    python -m railspark list
    python -m railspark <job> <data_dir> [<out_path>]

Without ``out_path`` the first rows are shown; with it the result is
written there as Parquet.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys

import railspark.plans as plans_pkg
from railspark.session import build_session

SKIP = {"common", "catalog"}


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        if info.name in SKIP:
            continue
        module = importlib.import_module(f"{plans_pkg.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    table = jobs()
    if len(argv) < 1 or argv[0] == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if argv[0] not in table or len(argv) < 2:
        print(__doc__)
        return 2
    spark = build_session(master=None)
    df = table[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


def cli() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    cli()
