"""Command line: ``python -m hirelens JOB TABLES_DIR`` runs one job and shows its first rows."""

import inspect
import sys

from hirelens import commands
from hirelens.session import local_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(commands, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == commands.__name__}


def main(argv) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(jobs())))
        return 0
    if len(argv) != 2 or argv[0] not in jobs():
        print("usage: python -m hirelens JOB TABLES_DIR   (python -m hirelens --list)")
        return 2
    spark = local_session()
    jobs()[argv[0]](spark, argv[1]).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
