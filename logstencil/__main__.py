"""Entry point for ``python -m logstencil``."""

from logstencil.cli import main

main()
