"""Command-line entry point: ``python -m tallyhouse --help``."""

from tallyhouse.cli import main

raise SystemExit(main())
