"""Service area bounds and spatial grid cells. ``endpoint`` is ``"pickup"`` or ``"dropoff"``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

# Bounding box of the service area in degrees; bounds are inclusive.
LONGITUDE_RANGE = (-74.02, -73.93)
LATITUDE_RANGE = (40.68, 40.85)


def in_service_area(endpoint: str) -> Column:
    """Check whether the trip endpoint is in the service area. NaN counts as outside, and nulls propagate."""
    return col(f"{endpoint}_longitude").between(*LONGITUDE_RANGE) & col(
        f"{endpoint}_latitude"
    ).between(*LATITUDE_RANGE)


def grid_cell(endpoint: str, cells_per_degree: int) -> tuple[Column, Column]:
    """Return the x and y indices of the grid cell containing the trip endpoint."""
    return (
        floor(col(f"{endpoint}_longitude") * cells_per_degree),
        floor(col(f"{endpoint}_latitude") * cells_per_degree),
    )
