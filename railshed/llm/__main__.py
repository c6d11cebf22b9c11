"""Run a corpus job on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from railshed.llm import jobs
from railshed.llm.dataflow import use_small_batches
from railshed.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}

# An option is exposed only for jobs that have a parameter of the same name.
_OPTIONS = {
    "output_dir": {"required": True, "help": "folder for what the job stores"},
    "tokenizer_dir": {"help": "folder of tokenizer files, by default TOKENIZER_DIR"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default ``sys.argv``) and run the requested job."""
    parser = argparse.ArgumentParser(prog="railshed.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="folder of input tables")
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for option in _OPTIONS.keys() & inspect.signature(job).parameters:
            job_parser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")
    spark = build_session(f"railshed {name}")
    use_small_batches(spark)
    result = JOBS[name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=40)


if __name__ == "__main__":
    main()
