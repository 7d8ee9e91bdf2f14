"""Run a built-in job from the command line: ``python -m tallygrove JOB DATA_DIR``."""

from collections.abc import Sequence

from tallygrove.command_line import run_job
from tallygrove.plans.catalog import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_job("tallygrove", all_jobs().values(), argv)


if __name__ == "__main__":
    main()
