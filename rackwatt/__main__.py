"""Entry point for ``python -m rackwatt`` and ``spark-submit``."""

from rackwatt.cli import main

if __name__ == "__main__":
    main()
