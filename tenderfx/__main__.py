"""Entry point for ``python -m tenderfx``; can also be passed to ``spark-submit``."""

from tenderfx.cli import main

if __name__ == "__main__":
    main()
