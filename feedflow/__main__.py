"""CLI entry point for `python -m feedflow` and `spark-submit feedflow/__main__.py`."""

from feedflow.cli import main

if __name__ == "__main__":
    main()
