"""Entry point for `python -m shopheat` and for spark-submit."""

from shopheat.cli import main

if __name__ == "__main__":
    main()
