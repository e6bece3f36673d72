"""Run a built-in job from a shell: ``python -m swellframe JOB TABLES OUTPUT``. Without arguments, list the jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from swellframe.jobs import all_jobs
from swellframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m swellframe", description=__doc__)
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "tables", nargs="?", metavar="TABLES", help="the folder that holds the tables"
    )
    parser.add_argument(
        "output",
        nargs="?",
        metavar="OUTPUT",
        help="a new folder for the result; else it is shown",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
    elif args.tables is None:
        parser.error("a job needs the folder of tables")
    elif args.output is None:
        jobs[args.job](build_session(), args.tables).show()
    else:
        jobs[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
