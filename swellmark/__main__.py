"""Entry point for ``python -m swellmark`` and spark-submit."""

from swellmark.cli import main

if __name__ == "__main__":
    main()
