"""Run one corpus report over the tables of a folder."""

from topuplens.catalog import get_module_jobs
from topuplens.cli import run_job_cli
from topuplens.llm import reports

if __name__ == "__main__":
    run_job_cli(get_module_jobs(reports), "topuplens.llm", __doc__)
