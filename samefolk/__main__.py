"""Entry point for ``python -m samefolk``."""

from samefolk.cli import main

if __name__ == "__main__":
    main()
