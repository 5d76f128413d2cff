"""CLI entry point for `python -m tarnworks` and spark-submit."""

from tarnworks.cli import main

main()
