"""Entry point for `python -m billsift` and for spark-submit."""

from billsift.cli import main

if __name__ == "__main__":
    main()
