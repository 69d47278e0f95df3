"""``python -m stayledger.llm JOB ...``"""

import sys

from stayledger.cli import main
from stayledger.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=JOBS,
            program="stayledger.llm",
            about="Prepare text corpora for language-model training.",
        )
    )
