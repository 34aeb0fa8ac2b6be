"""CLI entry point. Run ``python -m feedclean`` or pass this file to ``spark-submit``."""

from feedclean.cli import main

if __name__ == "__main__":
    main()
