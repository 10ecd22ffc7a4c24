"""Run a report from the command line: ``python -m twinsight.llm REPORT DATA_DIR``."""

from twinsight.__main__ import main
from twinsight.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
