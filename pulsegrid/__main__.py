"""Entry point for ``python -m pulsegrid`` and for ``spark-submit``."""

from pulsegrid.cli import main

if __name__ == "__main__":
    main()
