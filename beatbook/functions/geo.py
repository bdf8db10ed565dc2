"""Geospatial expressions for bounding box checks and coordinate conversion."""

from dataclasses import dataclass

# The WGS84 ellipsoid: semi-major axis in metres and first eccentricity squared.
SEMI_MAJOR_AXIS = 6378137.0
ECCENTRICITY_SQUARED = 6.69437999014e-3


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        return (
            f"({latitude} BETWEEN {self.south!r}D AND {self.north!r}D"
            f" AND {longitude} BETWEEN {self.west!r}D AND {self.east!r}D)"
        )

    def excludes(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        """Check whether a point is outside the box. A point with a null coordinate is missing, not outside."""
        return f"({latitude} IS NOT NULL AND {longitude} IS NOT NULL AND NOT {self.contains(latitude, longitude)})"


# City bounding box in degrees. Coordinates outside it are treated as failed geocodes.
CITY_BOUNDS = BoundingBox(south=41.6, north=42.1, west=-87.9, east=-87.5)
WORLD_BOUNDS = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def to_ecef(latitude: str, longitude: str) -> tuple[str, str, str]:
    """Convert coordinates in degrees at altitude 0 to Earth-centred, Earth-fixed (ECEF) x, y and z in metres."""
    phi = f"radians({latitude})"
    lam = f"radians({longitude})"
    radius = f"({SEMI_MAJOR_AXIS!r}D / sqrt(1D - {ECCENTRICITY_SQUARED!r}D * sin({phi}) * sin({phi})))"
    return (
        f"{radius} * cos({phi}) * cos({lam})",
        f"{radius} * cos({phi}) * sin({lam})",
        f"{radius} * (1D - {ECCENTRICITY_SQUARED!r}D) * sin({phi})",
    )
