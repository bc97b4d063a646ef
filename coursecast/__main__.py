"""Entry point for `python -m coursecast` and spark-submit."""

from coursecast.cli import main

if __name__ == "__main__":
    main()
