"""Run a corpus job on a folder of input tables."""

import argparse
import inspect

from sheetpanel.llm import queries
from sheetpanel.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__
        and "spark" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m sheetpanel.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    options = parser.parse_args(argv)
    jobs[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
