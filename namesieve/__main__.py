"""CLI entry point. Run `python -m namesieve` or pass this file to `spark-submit`."""

from namesieve.cli import main

if __name__ == "__main__":
    main()
