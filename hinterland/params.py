"""Parameters of the cleaning rules and of the catchment assignment."""

from __future__ import annotations

from dataclasses import dataclass

# Feature codes of inhabited places (GeoNames class P): populated place,
# seats of first- to fourth-order divisions, capital, locality, farm village.
INHABITED_FEATURE_CODES = ("PPL", "PPLA", "PPLA2", "PPLA3", "PPLA4", "PPLC", "PPLL", "PPLF")
INHABITED_FEATURE_CLASS = "P"

# Mean Earth radius used by every distance in the library, in km.
EARTH_RADIUS_KM = 6371.0

# Population scale of the radius curve: radius approaches max_r as
# population grows past a few multiples of this number.
POPULATION_SCALE = 1_443_000.0

# Exponent of the distance-decay impact, exp(DECAY * distance / radius).
DECAY = -1.4


def validate(threshold, min_r, max_r, max_rounds) -> None:
    """Raise ValueError for a parameter set the assignment cannot run."""
    if not (min_r > 0 and min_r <= max_r):
        raise ValueError(f"radius bounds must satisfy 0 < min_r <= max_r, got {min_r}, {max_r}")
    if max_rounds < 1:
        raise ValueError(f"max_rounds must be at least 1, got {max_rounds}")
    if threshold is None:
        raise ValueError("threshold must be set")


@dataclass(frozen=True)
class CatchmentParams:
    """One parameter set of the catchment assignment.

    threshold: places with at least this many people are metros, the rest towns.
    min_r, max_r: the influence radius runs from min_r (no people) towards max_r, in km.
    max_rounds: the run stops after this round even if captures continue.
    """

    threshold: int = 200_000
    min_r: float = 10.0
    max_r: float = 90.0
    max_rounds: int = 19

    def __post_init__(self) -> None:
        validate(self.threshold, self.min_r, self.max_r, self.max_rounds)


DEFAULT_PARAMS = CatchmentParams()
