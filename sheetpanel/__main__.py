"""CLI entry point for `python -m sheetpanel` and `spark-submit`."""

from sheetpanel.cli import main

if __name__ == "__main__":
    main()
