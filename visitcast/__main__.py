"""CLI entry point. Run `python -m visitcast` or pass this file to spark-submit."""

from visitcast.cli import main

if __name__ == "__main__":
    main()
