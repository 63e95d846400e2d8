"""Entry point for ``python -m starsift``. This file can also be passed to ``spark-submit``."""

from starsift.cli import main

raise SystemExit(main())
