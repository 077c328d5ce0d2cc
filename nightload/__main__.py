"""Entry point for ``python -m nightload`` and ``spark-submit``."""

from nightload.cli import main

main()
