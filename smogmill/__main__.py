"""Entry point for `python -m smogmill`."""

from smogmill.cli import main

raise SystemExit(main())
