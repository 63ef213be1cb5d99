"""Entry point for `python -m roadrisk`."""

from roadrisk.cli import main

if __name__ == "__main__":
    main()
