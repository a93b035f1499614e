"""SQL expressions for normalizing and validating dataset paths."""

from __future__ import annotations


def path_to_dataset(path: str) -> str:
    """Convert a path to a dataset name by stripping one trailing slash."""
    return f"IF(endswith({path}, '/'), left({path}, length({path}) - 1), {path})"


def has_parent_segment(path: str) -> str:
    """Check whether the path contains a `..` segment, which would allow path traversal."""
    return f"contains(concat('/', {path}, '/'), '/../')"
