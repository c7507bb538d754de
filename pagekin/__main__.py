"""Entry point for ``python -m pagekin`` and ``spark-submit``."""

from pagekin.cli import main

main()
