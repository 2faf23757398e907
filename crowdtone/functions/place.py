"""Labels and grid cells for a post's coordinates. No geocoding is performed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel place label for posts without coordinates.
NO_PLACE = "NONE"


def place_label(lat: Column, lon: Column) -> Column:
    """Return the space-separated latitude and longitude, or ``NO_PLACE`` if either is null."""
    return F.coalesce(
        F.concat(_format_double(lat), F.lit(" "), _format_double(lon)), F.lit(NO_PLACE)
    )


def grid_cell(lat: Column, lon: Column) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon`` on a one-degree grid. Both are null for missing or invalid coordinates."""
    is_valid = lat.between(-90, 90) & lon.between(-180, 180)
    return [
        F.when(is_valid, F.floor(lat).cast("int")).alias("cell_lat"),
        F.when(is_valid, F.floor(lon).cast("int")).alias("cell_lon"),
    ]


def _format_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip to the same value.

    Before Java 19, a cast can emit extra digits in scientific notation (2e23 as 1.9999999999999998E23),
    so those rare values are reformatted. This keeps place labels consistent across Java versions.
    """
    text = value.cast("string")
    patterns = F.split(F.lit(" ".join(f"%.{digits}E" for digits in range(1, 17))), " ")
    candidates = F.transform(patterns, lambda pattern: F.printf(pattern, value))
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    return F.when(
        text.contains("E"), F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(text)
