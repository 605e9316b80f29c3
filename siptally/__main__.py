"""Entry point for ``python -m siptally`` and for ``spark-submit``."""

from siptally.cli import main

if __name__ == "__main__":
    main()
