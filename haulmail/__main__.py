"""Entry point for ``python -m haulmail`` and ``spark-submit``."""

from haulmail.cli import main

if __name__ == "__main__":
    main()
