"""Run a corpus job: python -m formbook.llm JOB --data FOLDER --output FOLDER"""

from formbook.catalog import get_module_jobs
from formbook.cli import main
from formbook.llm import jobs
from formbook.llm.inputs import TABLES

main(known=get_module_jobs(jobs), tables=TABLES)
