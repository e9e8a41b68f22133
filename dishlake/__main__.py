"""CLI entry point for ``python -m dishlake`` and ``spark-submit dishlake/__main__.py``."""

from dishlake.cli import main

if __name__ == "__main__":
    main()
