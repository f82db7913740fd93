"""Boroughs, alarm severities and ZIP codes. String matching is case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, trim, when

# Incident records use the prefixed borough labels; other sources use the plain names.
BOROUGH_LABELS = (
    "1 - Manhattan",
    "2 - Bronx",
    "3 - Staten Island",
    "4 - Brooklyn",
    "5 - Queens",
)
BOROUGHS = tuple(label.split(" - ")[1] for label in BOROUGH_LABELS)

INITIAL = "Initial Alarm"
STANDARD = "Standard Alarm"
CRITICAL = "Critical Alarm"
UNCLASSIFIED = "Unclassified Alarm"

# Alarm levels by severity, covering both the legacy one-digit and the new two-digit codes.
SEVERITY_LEVELS = {
    INITIAL: (
        "0 - Initial alarm",
        "00 - Complaint/Still",
    ),
    STANDARD: (
        "1 - More than initial alarm, less than Signal 7-5",
        "11 - First Alarm",
        "2 - 2nd alarm",
        "22 - Second Alarm",
    ),
    CRITICAL: (
        "7 - Signal 7-5",
        "75 - All Hands Working",
        "3 - 3rd alarm",
        "33 - Third Alarm",
        "4 - 4th alarm",
        "44 - Fourth Alarm",
        "5 - 5th alarm",
        "55 - Fifth Alarm",
        "66 - Sixth Alarm",
        "77 - Seventh Alarm",
        "88 - Eighth Alarm",
    ),
}

# Sentinel value that dispatchers enter when the ZIP code is unknown.
PLACEHOLDER_ZIP = "99999"


def classify_alarm(
    level: str,
    severity_levels: Mapping[str, Sequence[str]] = SEVERITY_LEVELS,
    default: str = UNCLASSIFIED,
) -> Column:
    """Map an alarm level to its severity, using `default` for unknown or null levels."""
    level_col = col(level)
    cases = [
        when(level_col.isin(*levels), severity)
        for severity, levels in severity_levels.items()
    ]
    return coalesce(*cases, lit(default))


def is_critical(level: str) -> Column:
    """Check whether an alarm level is critical. Returns false for null."""
    return coalesce(col(level).isin(*SEVERITY_LEVELS[CRITICAL]), lit(False))


def strip_code_prefix(label: str) -> Column:
    """Remove the `<digits> - ` prefix from a label, if present."""
    return regexp_replace(label, "^[0-9]+ - ", "")


def borough_name(label: str) -> Column:
    """Map a borough label to its name, or null if it is not in `BOROUGH_LABELS`."""
    cases = (
        f"WHEN '{text}' THEN '{name}'" for text, name in zip(BOROUGH_LABELS, BOROUGHS)
    )
    return expr(f"CASE {label} {' '.join(cases)} END")


def is_valid_zip(zipcode: str) -> Column:
    """Check whether a ZIP is five ASCII digits and not the placeholder. Returns false for null."""
    return expr(
        rf"coalesce({zipcode} RLIKE r'^[0-9]{{5}}\z' AND {zipcode} != '{PLACEHOLDER_ZIP}', false)"
    )


def normalize_zip(zipcode: str) -> Column:
    """Trim spaces from a ZIP code and remove any extension such as `-1234`."""
    return regexp_replace(trim(zipcode), r"-[0-9]+\z", "")
