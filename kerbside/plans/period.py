"""Default reporting period and reference dates for queries."""

from datetime import UTC, date, datetime

START = datetime(2026, 2, 16, tzinfo=UTC)
END = datetime(2026, 3, 2, tzinfo=UTC)
FIRST_SNAPSHOT = datetime(2026, 2, 16, 1, tzinfo=UTC)

REPORT_DATE = date(2026, 3, 1)
GAUGES_AS_OF = datetime(2026, 3, 1, 18, tzinfo=UTC)
LOGS_AS_OF = datetime(2026, 3, 4, tzinfo=UTC)

# Train/test cutoffs: models train on earlier days and are evaluated on the rest.
FIRST_SCORED_DAY = date(2026, 2, 26)
FORECAST_FROM = datetime(2026, 2, 28, tzinfo=UTC)

# Cutoffs at which the restart drills stop the streams.
RESTART_AT = datetime(2026, 3, 3, 7, 2, 30, tzinfo=UTC)
FIRST_OPEN_DAY = date(2026, 3, 3)

# Date of the simulated topic outage in the publishing drill.
OUTAGE_DAY = date(2026, 2, 21)
