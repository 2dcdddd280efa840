"""The script to hand to Spark: ``spark-submit run_job.py JOB --data FOLDER --output-dir FOLDER``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
