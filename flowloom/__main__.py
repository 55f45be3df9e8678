"""Entry point for ``python -m flowloom`` and for ``spark-submit``."""

from flowloom.cli import main

if __name__ == "__main__":
    main()
