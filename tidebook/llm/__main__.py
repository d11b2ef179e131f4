"""CLI entry point for the corpus jobs: `python -m tidebook.llm <job> <data_dir> [options]`."""

from tidebook.cli import find_module_jobs, main
from tidebook.llm import queries

if __name__ == "__main__":
    main(offered=find_module_jobs(queries))
