"""Entry point for ``python -m rucklens`` and ``spark-submit``."""

from rucklens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
