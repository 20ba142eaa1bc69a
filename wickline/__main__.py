"""Entry point for ``python -m wickline``."""

from wickline.cli import main

if __name__ == "__main__":
    main()
