"""Entry point for ``python -m ledgersift`` and for ``spark-submit``."""

from ledgersift.cli import main

if __name__ == "__main__":
    main()
