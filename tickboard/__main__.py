"""Entry point for ``python -m tickboard`` and for ``spark-submit``."""

from tickboard.cli import main

if __name__ == "__main__":
    main()
