"""Entry point for ``python -m bonusbook`` and ``spark-submit``."""

from bonusbook.cli import main

if __name__ == "__main__":
    main()
