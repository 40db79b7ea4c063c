"""Run one job from the command line: `python -m starweave JOB DATA_DIR [--out OUT_DIR]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from starweave.catalog import JOB_MODULES, all_jobs
from starweave.operators.metering import timed
from starweave.session import build_session
from starweave.sources.releases import publish


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run the job, optionally publish its output, and show the first rows of the result."""
    jobs = all_jobs(modules)
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="starweave",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("--out", help="the folder in which to publish the output")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="further arguments of the job, as JSON",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starweave").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    options = args.options | ({"out_dir": args.out} if accepts_out_dir else {})
    with timed(args.job):
        result_df = job(spark, args.data_dir, **options)
        if args.out and not accepts_out_dir:
            with publish(spark, args.out) as release:
                result_df = release.save("result", result_df)
        result_df.show()


if __name__ == "__main__":
    main()
