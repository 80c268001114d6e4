"""CLI entry point for the corpus operators: `python -m holdfast.llm <report> --input-dir ...`."""

import sys

from holdfast.cli import main
from holdfast.llm.queries import REPORTS

if __name__ == "__main__":
    sys.exit(main(jobs={report.__name__: report for report in REPORTS}))
