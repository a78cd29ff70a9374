"""CLI entry point for ``python -m runlens`` and ``spark-submit runlens/__main__.py``."""

from runlens.cli import main

if __name__ == "__main__":
    main()
