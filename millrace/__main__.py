"""Entry point for the ``millrace`` CLI, run via ``python -m millrace`` or ``spark-submit``."""

from millrace.cli import main

if __name__ == "__main__":
    main()
