"""DataFrame-to-DataFrame operators: staging, trend, scoring, quality, reports,
profiling, extensions and the isolation forest."""

from . import extensions, forest, profiling, quality, reports, scoring, selection, staging, trend

__all__ = [
    "extensions",
    "forest",
    "profiling",
    "quality",
    "reports",
    "scoring",
    "selection",
    "staging",
    "trend",
]
