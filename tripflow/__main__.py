"""``python -m tripflow``: the command-line entry point."""

from tripflow.cli import main

main()
