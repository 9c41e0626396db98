"""Entry point for `python -m topuplens` and for spark-submit."""

from topuplens.cli import main

if __name__ == "__main__":
    main()
