"""Source readers. Each text format has a ``parse_*`` function for lines and a ``read_*`` function for paths."""
