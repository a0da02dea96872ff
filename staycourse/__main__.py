"""Command-line entry point, which also serves as the script for `spark-submit`."""

from staycourse.cli import main

if __name__ == "__main__":
    main()
