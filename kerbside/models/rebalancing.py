"""Rebalance vehicles that exceed the idle threshold to zones with higher demand."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbside.domain import IDLE_ALERT_MINUTES
from kerbside.operators import trips, vehicles
from kerbside.operators.rows import union_all
from kerbside.operators.sequences import with_total_before
from kerbside.session import materialize

MOVE = "move"
ZONE_IS_BUSY = "zone_is_busy"
NO_ROOM = "no_room"

# Ties in idle time are broken by a hash bucket, which also splits tied vehicles into slices.
_TIE_SLICES = 64


@dataclass(frozen=True)
class ZoneLoad:
    zone: str
    vehicles: int
    overdue: int
    pickups: int


@dataclass(frozen=True)
class Transfer:
    origin: str
    target: str
    vehicles: int


def allocate_quotas(zones: list[ZoneLoad]) -> dict[str, int]:
    """Return each zone's vehicle quota, proportional to its pickups and rounded down."""
    fleet_size = sum(z.vehicles for z in zones)
    total_pickups = sum(z.pickups for z in zones)
    return {
        z.zone: fleet_size * z.pickups // total_pickups if total_pickups else 0
        for z in zones
    }


def plan_transfers(zones: list[ZoneLoad]) -> list[Transfer]:
    """Plan transfers from over-quota zones (least busy first) to under-quota ones (busiest first)."""
    quotas = allocate_quotas(zones)
    zones_by_demand = sorted(
        zones, key=lambda z: (z.pickups / max(z.vehicles, 0.5), z.zone)
    )
    capacity = {
        z.zone: max(quotas[z.zone] - z.vehicles, 0) for z in reversed(zones_by_demand)
    }
    transfers = []
    for origin in zones_by_demand:
        surplus = min(origin.overdue, origin.vehicles - quotas[origin.zone])
        for target in capacity:
            move_count = min(surplus, capacity[target])
            if move_count > 0:
                transfers.append(Transfer(origin.zone, target, move_count))
                surplus, capacity[target] = (
                    surplus - move_count,
                    capacity[target] - move_count,
                )
    return transfers


def _collect_zone_loads(
    states: DataFrame, events: DataFrame, is_overdue: Column
) -> list[ZoneLoad]:
    flag_dfs = [
        states.select(
            "zone", lit(True).alias("is_vehicle"), is_overdue.alias("is_overdue")
        ),
        trips.get_pickups_and_dropoffs(events, "zone").select(
            "pickup.zone", lit(True).alias("is_pickup")
        ),
    ]
    counts = [count_if(flag) for flag in ("is_vehicle", "is_overdue", "is_pickup")]
    return [
        ZoneLoad(*row)
        for row in union_all(flag_dfs).groupBy("zone").agg(*counts).collect()
    ]


def _with_idle_rank(overdue: DataFrame) -> DataFrame:
    """Add `place`, each vehicle's zero-based rank within its zone by descending idle minutes."""
    keyed = overdue.withColumns(
        {
            "urgency": -floor("idle_minutes"),
            "lot": pmod(xxhash64("vehicle_id"), lit(_TIE_SLICES)),
            "one": lit(1),
        }
    )
    order_cols = ["urgency", "lot", "vehicle_id"]
    slice_key = struct("urgency", "lot")
    ranked = with_total_before(keyed, ["zone"], order_cols, slice_key, "one")
    return ranked.select(*overdue.columns, col("total_before").alias("place"))


def _lookup_by_zone(
    zone_col: str, values_by_zone: dict[str, object], data_type: str
) -> Column:
    cases = [
        when(col(zone_col) == zone, value) for zone, value in values_by_zone.items()
    ]
    return coalesce(*cases, lit(None)).cast(data_type)


def propose_moves(
    events: DataFrame, threshold_minutes: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Return one row per vehicle over the idle threshold, with its proposed zone, if any.

    Vehicles only move from over-quota zones to under-quota zones, which always have more pickups
    per vehicle, and no zone is filled beyond its quota. The longest-idle vehicles move first.
    `decision` is move, zone_is_busy (the vehicle's current zone has no surplus) or no_room.
    """
    vehicles.check_idle_threshold(threshold_minutes)
    is_overdue = col("idle_minutes") > threshold_minutes
    states = materialize(
        vehicles.compute_idle_times(events).select("vehicle_id", "zone", "idle_minutes")
    )
    zones = _collect_zone_loads(states, events, is_overdue)

    destinations = []
    move_counts = dict.fromkeys((z.zone for z in zones), 0)
    for transfer in plan_transfers(zones):
        move_counts[transfer.origin] += transfer.vehicles
        in_transfer = (col("zone") == transfer.origin) & (
            col("place") < move_counts[transfer.origin]
        )
        destinations.append(when(in_transfer, transfer.target))

    quotas = allocate_quotas(zones)
    is_busy = _lookup_by_zone(
        "zone", {z.zone: z.vehicles <= quotas[z.zone] for z in zones}, "boolean"
    )
    decision = when(isnotnull("proposed_zone"), MOVE).when(is_busy, ZONE_IS_BUSY)
    demand = {
        z.zone: z.pickups / z.vehicles if z.vehicles else float("inf") for z in zones
    }
    return (
        _with_idle_rank(states.filter(is_overdue))
        .withColumn("proposed_zone", coalesce(*destinations, lit(None).cast("string")))
        .select(
            "vehicle_id",
            "idle_minutes",
            "zone",
            _lookup_by_zone("zone", demand, "double").alias("pickups_per_vehicle"),
            "proposed_zone",
            _lookup_by_zone("proposed_zone", demand, "double").alias(
                "proposed_pickups_per_vehicle"
            ),
            decision.otherwise(NO_ROOM).alias("decision"),
        )
    )
