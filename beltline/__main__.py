"""Entry point for ``python -m beltline`` and ``spark-submit``."""

from beltline.cli import main

if __name__ == "__main__":
    main()
