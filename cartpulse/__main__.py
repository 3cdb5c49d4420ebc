"""Entry point for ``python -m cartpulse`` and for ``spark-submit``."""

from cartpulse.cli import main

if __name__ == "__main__":
    main()
