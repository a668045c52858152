"""Entry point for ``python -m kerbside``."""

from kerbside.cli import main

raise SystemExit(main())
