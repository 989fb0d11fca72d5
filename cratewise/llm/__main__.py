"""CLI entry point: ``python -m cratewise.llm`` runs a corpus query on a data directory."""

from cratewise.cli import main
from cratewise.jobs import get_module_jobs
from cratewise.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
