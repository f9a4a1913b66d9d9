"""CLI entry point for ``python -m foldgrade`` and ``spark-submit foldgrade/__main__.py``."""

from foldgrade.cli import main

if __name__ == "__main__":
    main()
