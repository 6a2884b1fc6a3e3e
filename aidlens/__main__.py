"""Entry point for ``python -m aidlens``; this file can also be passed to ``spark-submit``."""

from aidlens.cli import main

if __name__ == "__main__":
    main()
