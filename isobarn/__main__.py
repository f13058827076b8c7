"""CLI entry point for `python -m isobarn` and `spark-submit isobarn/__main__.py`."""

from isobarn.cli import main

if __name__ == "__main__":
    main()
