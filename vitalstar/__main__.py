"""Entry point for ``python -m vitalstar`` and spark-submit."""

from vitalstar.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
