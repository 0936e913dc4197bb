"""Run a corpus operator on a data folder and write its result as Parquet."""

import argparse
import inspect

from shopheat.llm import queries
from shopheat.session import build_session


def main() -> None:
    jobs = {job.__name__: job for job in queries.JOBS}
    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shopheat.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    spark = build_session(f"shopheat {options.job}")
    jobs[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
