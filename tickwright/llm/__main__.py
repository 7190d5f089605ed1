"""Command-line interface for the corpus jobs: ``python -m tickwright.llm JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickwright.llm.jobs import JOBS
from tickwright.session import build_session


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[], SparkSession] = build_session,
) -> None:
    """Run one job, and show or write its result."""
    jobs = {job.__name__: job for job in JOBS}
    help_lines = (
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m tickwright.llm",
        description="Training data for language models, on Spark.",
        epilog="\n".join(["jobs:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("--output", help="write the result to this new folder")
    args = parser.parse_args(argv)

    result_df = jobs[args.job](session_factory(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
