"""Entry point for ``python -m doublebill`` and ``spark-submit``."""

from doublebill.cli import main

if __name__ == "__main__":
    main()
