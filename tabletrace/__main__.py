"""Entry point for `python -m tabletrace` and `spark-submit`."""

from tabletrace.cli import main

if __name__ == "__main__":
    main()
