"""Job entry points that take input and output paths. ``python -m tallymill`` exposes each one as a command."""
