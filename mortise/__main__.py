"""Entry point for ``python -m mortise`` and ``spark-submit``."""

from mortise.cli import main

if __name__ == "__main__":
    main()
