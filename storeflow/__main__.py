"""CLI entry point for `python -m storeflow` and spark-submit."""

from storeflow.cli import main

if __name__ == "__main__":
    main()
