"""Entry point for ``python -m whalewake`` and ``spark-submit``."""

from whalewake.cli import main

if __name__ == "__main__":
    main()
