"""Entry point for `python -m pitchflow` and for `spark-submit`."""

from pitchflow.cli import main

if __name__ == "__main__":
    main()
