"""CLI entry point for `python -m driftwing` and `spark-submit`."""

from driftwing.cli import main

if __name__ == "__main__":
    main()
