"""CLI entry point for `python -m starlot`."""

from starlot.cli import main

if __name__ == "__main__":
    main()
