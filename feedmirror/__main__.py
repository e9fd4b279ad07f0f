"""CLI entry point for ``python -m feedmirror`` and ``spark-submit``."""

from feedmirror.cli import main

if __name__ == "__main__":
    main()
