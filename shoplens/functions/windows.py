"""Window specifications shared by the reports."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def whole_result() -> WindowSpec:
    """A frame over every row of an already aggregated, small result."""
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
