"""CLI entry point, which also works with spark-submit."""

from kerbside.cli import main

if __name__ == "__main__":
    main()
