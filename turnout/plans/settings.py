"""Report configuration. The defaults reproduce the published results."""

from __future__ import annotations

from dataclasses import dataclass

from turnout.operators.cleaning import FIRST_YEAR, LAST_YEAR
from turnout.operators.outliers import IQR_MULTIPLIER


@dataclass(frozen=True)
class Settings:
    """Year range for the borough reports, IQR multiplier for trimming, and time zone for durations.

    If `time_zone` is set, timestamps are interpreted as local times in that zone, and durations are
    actual elapsed seconds. Otherwise, durations are wall-clock differences.
    """

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    fence_factor: float = IQR_MULTIPLIER
    time_zone: str | None = None


DEFAULT_SETTINGS = Settings()
