"""Alerts for vehicles that stop reporting while the feed goes on.

A vehicle's state is its last report.  A timer in event time raises the alert
once the feed is more than the limit past it, so no further row of the vehicle
is needed; a gap between two of its reports raises the same alert.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from transitlake.functions.geo import has_fix

# Executors' Python workers may lack the package, so this module's functions go there by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT_S = 600
#: Rows with one timestamp may be split over micro-batches; the watermark stays so far behind.
SLACK_MS = 1_000

ALERT = "vehicle_number int, last_seen timestamp, longitude float, latitude float"
STATE = "seen_us long, longitude double, latitude double"


def _silences(limit_s: int):
    limit_us = limit_s * 1_000_000

    def alerts(vehicle: int, found: list[tuple]) -> pd.DataFrame:
        seen, longitude, latitude = zip(*found)
        return pd.DataFrame({"vehicle_number": vehicle, "last_seen": pd.to_datetime(pd.Series(seen), unit="us"), "longitude": pd.Series(longitude, dtype="float32"), "latitude": pd.Series(latitude, dtype="float32")})

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield alerts(key[0], [state.get])
            state.remove()
            return
        last, found = tuple(state.get) if state.exists else None, []
        rows = pd.concat(list(batches)).sort_values(["seen_us", "longitude", "latitude"], na_position="last")
        for seen, longitude, latitude in rows.drop_duplicates("seen_us")[["seen_us", "longitude", "latitude"]].itertuples(index=False):
            new = (int(seen), None, None) if pd.isna(longitude) else (int(seen), float(longitude), float(latitude))
            if last and new[0] == last[0]:
                new = min((x for x in (last, new) if x[1] is not None), default=new)
            elif last and new[0] - last[0] > limit_us:
                found.append(last)
            last = new
        state.update(last)
        state.setTimeoutTimestamp(last[0] // 1000 + limit_s * 1000 - SLACK_MS)
        if found:
            yield alerts(key[0], found)

    return run


def silent_vehicles(observations: DataFrame, limit_s: int = LIMIT_S) -> DataFrame:
    """(vehicle_number, last_seen, longitude, latitude) of each silence in a stream in order of timestamp.

    A vehicle is silent if it does not report for more than ``limit_s`` seconds
    while others do.  The place is the smallest reported with ``last_seen``, null
    without a fix.
    """
    fix = has_fix(F.col("longitude"), F.col("latitude"))
    place = [F.when(fix, F.col(c).cast("double")).alias(c) for c in ("longitude", "latitude")]
    # Rows without a vehicle still tell that the feed goes on, so the watermark comes before they are left out.
    rows = observations.withWatermark("timestamp", f"{SLACK_MS} milliseconds").where("vehicle_number IS NOT NULL")
    rows = rows.select("vehicle_number", "timestamp", F.unix_micros("timestamp").alias("seen_us"), *place)
    return rows.groupBy("vehicle_number").applyInPandasWithState(_silences(limit_s), ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
