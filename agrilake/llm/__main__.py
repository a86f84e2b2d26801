"""CLI entry point for the corpus operators: `python -m agrilake.llm --help`."""

from agrilake import cli
from agrilake.llm import queries

if __name__ == "__main__":
    cli.main(modules=[queries])
