"""Run one corpus job over a data folder and write its full result as Parquet."""

from __future__ import annotations

import argparse

from citytide.cli import discover_jobs
from citytide.llm import jobs
from citytide.session import build_session

JOBS = {
    name: job
    for name, job in discover_jobs(jobs).items()
    if job is not jobs.read_corpus
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="citytide.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents, pages and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    options = parser.parse_args()
    JOBS[options.job](build_session(options.master), options.data).write.parquet(
        options.out
    )


if __name__ == "__main__":
    main()
