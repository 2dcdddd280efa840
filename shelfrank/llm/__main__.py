"""The corpus jobs' command line: ``python -m shelfrank.llm JOB --data FOLDER --output-dir FOLDER``."""

from shelfrank.cli import main
from shelfrank.llm import jobs
from shelfrank.llm.inputs import TABLES

if __name__ == "__main__":
    main(modules=[jobs], tables=TABLES)
