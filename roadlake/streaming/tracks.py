"""Streaming track rebuild: per-journey clock, position and arrival state carried across micro-batches.

Analytic windows are not available on streams, so each journey is a state group handled with
`applyInPandasWithState`. Steps may arrive out of order, repeated, or in any batch split: a step is held in
the journey's state until every lower seq has arrived, then emitted with its absolute time and position.
Steps from the first arrival on are never emitted. State has no time limit: a journey under way goes on exactly where it was,
however long it was silent, and of an arrived one a mark of a few bytes stays, so that later steps cannot restart it.
The state store keeps both on disk. The same rules as the batch rebuild, so both give identical rows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The state function runs in executor Python workers; ship this module's code with it so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRACK_SCHEMA = "journey_id BIGINT, device_id STRING, seq INT, event_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE"
STATE_SCHEMA = "next_seq INT, gap_sum BIGINT, lat_u BIGINT, lon_u BIGINT, arrived BOOLEAN, pending STRING"

# What stays of a journey that has arrived.
ARRIVED = (0, 0, 0, 0, True, "")

_MICRO = 1_000_000.0


def _arrived(lat: int, lon: int, o_lat: int, o_lon: int, d_lat: int, d_lon: int) -> bool:
    def sign(x: int) -> int:
        return (x > 0) - (x < 0)
    return (lat - d_lat) * sign(d_lat - o_lat) >= 0 and (lon - d_lon) * sign(d_lon - o_lon) >= 0


def _as_int(value) -> int:
    return 0 if value is None or pd.isna(value) else int(value)


def advance_journey(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a journey's newly arrived steps into its state and emit the steps that became final."""
    (journey_id,) = key
    if state.exists:
        next_seq, gap_sum, lat, lon, arrived, pending_text = state.get
        if arrived:
            return
        pending = {int(k): v for k, v in json.loads(pending_text).items()}
    else:
        next_seq, gap_sum, lat, lon, arrived, pending = 1, 0, None, None, False, {}
    info = None
    for pdf in batches:
        if pdf.empty:
            continue
        info = pdf.iloc[0]
        for seq, gap, dlat, dlon in zip(pdf["seq"], pdf["gap_s"], pdf["dlat_u"], pdf["dlon_u"]):
            seq = int(seq)
            if seq >= next_seq and seq not in pending:
                pending[seq] = [_as_int(gap), _as_int(dlat), _as_int(dlon)]
    out = []
    if info is not None:
        o_lat, o_lon, d_lat, d_lon = (int(info[c]) for c in ("o_lat", "o_lon", "d_lat", "d_lon"))
        lat = o_lat if lat is None else lat
        lon = o_lon if lon is None else lon
        started = info["started_at"]
        while next_seq in pending:
            gap, dlat, dlon = pending.pop(next_seq)
            gap_sum, lat, lon = gap_sum + gap, lat + dlat, lon + dlon
            if _arrived(lat, lon, o_lat, o_lon, d_lat, d_lon):
                arrived = True
                break
            when = None if pd.isna(started) else pd.Timestamp(started) + pd.Timedelta(seconds=gap_sum)
            out.append((journey_id, info["device_id"], next_seq, when, lat / _MICRO, lon / _MICRO))
            next_seq += 1
    state.update(ARRIVED if arrived else (next_seq, gap_sum, lat, lon, False, json.dumps(pending)))
    yield pd.DataFrame(out, columns=["journey_id", "device_id", "seq", "event_time", "latitude", "longitude"])


def track_positions(steps: DataFrame, journeys: DataFrame, routes: DataFrame) -> DataFrame:
    """Stream of final track positions from a stream of step reports and static journeys and routes.

    `routes` carries the route ends in integer millionths of a degree (`o_lat`, `o_lon`, `d_lat`, `d_lon`).
    Steps of journeys missing from `journeys` are dropped by the inner join.
    """
    legs = (steps.join(journeys.select("journey_id", "device_id", "route_id", "started_at"), "journey_id")
            .join(routes, "route_id")
            .select("journey_id", "seq", "gap_s", "dlat_u", "dlon_u", "device_id", "started_at", "o_lat", "o_lon",
                    "d_lat", "d_lon"))
    return legs.groupBy("journey_id").applyInPandasWithState(
        advance_journey, TRACK_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
