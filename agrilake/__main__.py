"""CLI entry point for `python -m agrilake` and spark-submit."""

from agrilake.cli import main

if __name__ == "__main__":
    main()
