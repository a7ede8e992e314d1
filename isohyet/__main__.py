"""CLI entry point: ``python -m isohyet --help``."""

from isohyet.cli import main

if __name__ == "__main__":
    main()
