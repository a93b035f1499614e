"""Plan-independent distributed operators for ordering, graphs and set similarity."""
