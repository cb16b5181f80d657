"""CLI entry point: `python -m driftwing.llm QUERY DATA_DIR [options]`."""

from driftwing.cli import main
from driftwing.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs=QUERIES)
