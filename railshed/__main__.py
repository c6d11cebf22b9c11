"""Entry point for ``python -m railshed`` and ``spark-submit``."""

from railshed.cli import main

if __name__ == "__main__":
    main()
