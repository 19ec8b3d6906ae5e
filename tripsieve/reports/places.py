"""Geospatial anomaly reports. The isolation forest ignores coordinates, so these reports cover patterns it misses."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    zeroifnull,
)

from tripsieve.functions.places import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    grid_cell,
    in_service_area,
)
from tripsieve.functions.times import period_no, period_start
from tripsieve.operators import detection
from tripsieve.operators.components import connected_components
from tripsieve.operators.joins import Lookup
from tripsieve.operators.quantiles import medians
from tripsieve.schema import TRIP_KEY
from tripsieve.sources.scratch import stored

# Grid resolutions in cells per degree. A cell is roughly a city block or a neighbourhood, respectively.
BLOCKS_PER_DEGREE = 1000
NEIGHBOURHOODS_PER_DEGREE = 100

_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_SECONDS_PER_HOUR = 3600

# Blocks in the service area are indexed in row-major order, padded so that neighbour offsets never wrap around.
_X_ORIGIN, _Y_ORIGIN = (
    math.floor(low * BLOCKS_PER_DEGREE) - 1
    for low, _ in (LONGITUDE_RANGE, LATITUDE_RANGE)
)
_X_STRIDE = math.floor(LATITUDE_RANGE[1] * BLOCKS_PER_DEGREE) - _Y_ORIGIN + 2
_HOUR_STRIDE = (
    math.floor(LONGITUDE_RANGE[1] * BLOCKS_PER_DEGREE) - _X_ORIGIN + 2
) * _X_STRIDE


def find_hotspots(lake_df: DataFrame) -> DataFrame:
    """Return pickup blocks that have anomalies, with counts for each block and the 3x3 grid centred on it."""
    x, y = grid_cell("pickup", BLOCKS_PER_DEGREE)
    cell_counts_df = (
        lake_df.filter(in_service_area("pickup"))
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(*detection.trip_count_aggregates())
    )
    return (
        cell_counts_df.withColumn("cell_x", explode(expr("sequence(x - 1, x + 1)")))
        .withColumn("cell_y", explode(expr("sequence(y - 1, y + 1)")))
        .groupBy("cell_x", "cell_y")
        .agg(
            expr("sum(trips) FILTER (WHERE x = cell_x AND y = cell_y) AS trips"),
            expr(
                "sum(anomalies) FILTER (WHERE x = cell_x AND y = cell_y) AS anomalies"
            ),
            F.sum("trips").alias("near_trips"),
            F.sum("anomalies").alias("near_anomalies"),
        )
        .filter("anomalies > 0")
        .withColumn("near_rate", expr("near_anomalies / near_trips"))
    )


def find_route_fare_outliers(
    lake_df: DataFrame, min_trips: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return rows whose fare is more than ``factor`` times above or below the exact median for their route.

    A route is a pair of pickup and dropoff neighbourhoods in the service area. There are at most
    180 * 180 routes, so their medians are small enough to broadcast.
    """
    route_key = ["from_x", "from_y", "to_x", "to_y"]
    cell_columns = (
        *grid_cell("pickup", NEIGHBOURHOODS_PER_DEGREE),
        *grid_cell("dropoff", NEIGHBOURHOODS_PER_DEGREE),
    )
    trips = lake_df.filter(
        in_service_area("pickup") & in_service_area("dropoff")
    ).withColumns(dict(zip(route_key, cell_columns)))
    route_medians_df = medians(trips, "fare_amount", route_key).filter(
        (col("n") >= min_trips) & (col("median") > 0)
    )
    fare = col("fare_amount")
    median = col("median")
    return (
        trips.join(broadcast(route_medians_df), route_key)
        .filter((fare > median * factor) | (fare < median / factor))
        .selectExpr(
            *TRIP_KEY,
            "fare_amount",
            "is_anomaly",
            "n AS route_trips",
            "median AS route_median",
            "fare_amount / median AS fare_ratio",
        )
    )


def group_into_incidents(lake_df: DataFrame) -> DataFrame:
    """Group anomalous trips into incidents using connected components, with no limit on path length.

    A cell is one block in one hour. Cells are adjacent if hour, x and y each differ by at most one.
    An incident is a connected component of cells with alerts, identified by its smallest cell ID.
    """
    x, y = grid_cell("pickup", BLOCKS_PER_DEGREE)
    hour = period_no(col("pickup_datetime"), _SECONDS_PER_HOUR)
    alerts_df = (
        detection.anomalies(lake_df)
        .filter(in_service_area("pickup"))
        .withColumn(
            "node", hour * _HOUR_STRIDE + (x - _X_ORIGIN) * _X_STRIDE + (y - _Y_ORIGIN)
        )
    )
    root_lookup = Lookup(
        _find_cell_components(stored(alerts_df.select("node").distinct())), ["node"]
    )
    return (
        root_lookup.attach(alerts_df, "left")
        .groupBy(coalesce("root", "node").alias("root"))
        .agg(
            F.max("node").alias("last_node"),
            count_distinct("node").alias("cells"),
            count_distinct(*TRIP_KEY).alias("alerts"),
            F.min("anomaly_score").alias("worst_score"),
        )
        .select(
            period_start(expr(f"root div {_HOUR_STRIDE}"), _SECONDS_PER_HOUR).alias(
                "first_hour"
            ),
            expr(f"root % {_HOUR_STRIDE} div {_X_STRIDE} + {_X_ORIGIN} AS cell_x"),
            expr(f"root % {_X_STRIDE} + {_Y_ORIGIN} AS cell_y"),
            period_start(
                expr(f"last_node div {_HOUR_STRIDE}"), _SECONDS_PER_HOUR
            ).alias("last_hour"),
            "cells",
            "alerts",
            "worst_score",
        )
    )


def _find_cell_components(cells_df: DataFrame) -> DataFrame:
    """Return the component ``root`` of each non-isolated cell. Each cell looks up its 13 neighbours with higher IDs."""
    hour = expr(f"node div {_HOUR_STRIDE}")
    first_hour, last_hour = cells_df.agg(
        zeroifnull(F.min(hour)), zeroifnull(F.max(hour))
    ).first()
    offsets = (
        dh * _HOUR_STRIDE + dx * _X_STRIDE + dy
        for dh, dx, dy in product(_NEIGHBOUR_OFFSETS, repeat=3)
    )
    edges_df = (
        cells_df.withColumn(
            "step", explode(lit([offset for offset in offsets if offset > 0]))
        )
        .select(
            expr("node AS low"),
            expr("node + step AS high"),
            (hour - first_hour).alias("layer"),
        )
        .join(cells_df.selectExpr("node AS high"), "high", "left_semi")
    )
    return connected_components(edges_df, last_hour - first_hour + 1)
