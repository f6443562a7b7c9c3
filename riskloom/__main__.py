"""Entry point for ``python -m riskloom``."""

from riskloom.cli import main

raise SystemExit(main())
