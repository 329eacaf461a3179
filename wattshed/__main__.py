"""Entry point for ``python -m wattshed``."""

from wattshed.cli import main

main()
