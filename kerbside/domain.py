"""Domain constants and business thresholds shared by all jobs."""

from dataclasses import dataclass
from datetime import timedelta

# Vehicle statuses reported by trackers: waiting, driving to a pickup, carrying a passenger.
IDLE = "idle"
ENROUTE = "enroute"
ON_TRIP = "on_trip"
VEHICLE_STATUSES = (IDLE, ENROUTE, ON_TRIP)

# Time-of-day buckets as (label, start hour, exclusive end hour) in UTC. All other hours are night.
DAY_PARTS = (("morning_peak", 6, 10), ("midday", 10, 16), ("evening_peak", 16, 20))
NIGHT = "night"

# Profitability statuses of a reconciled vehicle-day, and the margin (%) below which it is at risk.
PROFITABLE = "PROFITABLE"
AT_RISK = "AT_RISK"
UNPROFITABLE = "UNPROFITABLE"
PROFITABILITY_STATUSES = (PROFITABLE, AT_RISK, UNPROFITABLE)
AT_RISK_MARGIN = 10

# Service flags of an expense claim.
SERVICE_OK = "OK"
SERVICE_REQUIRED = "SERVICE_REQUIRED"

UNKNOWN = "unknown"

# Site name that a deployment uses in its own metric samples and logs.
LOCAL_SITE = "local"

METRICS_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=10)
IDLE_ALERT_MINUTES = 180

# A tracker that sends no events for longer than this is considered offline.
MAX_SILENCE = timedelta(minutes=20)

# The feed is considered down when no events arrive from any tracker for longer than this.
STALE_AFTER = timedelta(seconds=60)


@dataclass(frozen=True)
class ServiceArea:
    """A city divided into four zones at the latitude and longitude of its centre."""

    name: str
    latitude: float
    longitude: float

    @property
    def zones(self) -> tuple[str, ...]:
        quadrants = ("Northeast", "Northwest", "Southeast", "Southwest")
        return tuple(f"{self.name}_{quadrant}" for quadrant in quadrants)


COLOMBO = ServiceArea("Colombo", 6.9271, 79.8612)
