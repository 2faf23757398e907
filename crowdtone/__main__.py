"""Entry point for ``python -m crowdtone`` and for spark-submit."""

from crowdtone.cli import main

if __name__ == "__main__":
    main()
