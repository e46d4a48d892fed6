"""Run a corpus job on a data directory: ``python -m tarnhouse.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from tarnhouse.llm import queries
from tarnhouse.session import build_session, configure_shuffle_partitions
from tarnhouse.workspace import removing_scratch

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        prog="python -m tarnhouse.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument("data_dir", help="a folder with one <name>.parquet per table")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tarnhouse {args.job}")
    configure_shuffle_partitions(spark, args.data_dir)
    with removing_scratch(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
