"""Plans: the wired scoring chain, the full runs and one job per query."""

from .chain import ScoreChain
from .runs import DataQualityError, data_quality_run, health_scoring_run, load_sources

__all__ = ["DataQualityError", "ScoreChain", "data_quality_run", "health_scoring_run", "load_sources"]
