"""Study parameters, defaulting to the values used for the national network."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Study configuration. Every job accepts these fields as keyword arguments."""

    # Cleaning
    min_session_minutes: int = 2
    max_session_hours: int = 48
    swapped_months: tuple[date, date] = (date(2023, 2, 1), date(2023, 8, 31))
    energy_factor: int = 5
    # Operators whose reported durations are treated as minutes instead of hours when computing the energy limit
    minute_operators: tuple[str, ...] = ()

    # Scope; date ranges are inclusive
    window: tuple[date, date] = (date(2023, 2, 1), date(2024, 12, 31))
    excluded_districts: tuple[str, ...] = ("Lisboa", "Porto")
    district: str = "Coimbra"

    # Spatial joins
    snap_tolerance_m: float = 5.0
    cover_radius_m: float = 20.0
    corridor_m: float = 100.0
    # Straight-line radius within which a fast station covers nearby roads
    fast_reach_m: float = 3000.0

    # Pressure, spatial statistics and station clustering
    pressure_cuts: tuple[float, float, float] = (50.0, 200.0, 500.0)
    neighbours: int = 13
    max_neighbours: int = 30
    permutations: int = 999
    alpha: float = 0.05
    priority_percentile: int = 90
    clusters: int = 4
    seed: int = 42

    def __post_init__(self):
        checks = {
            "max_session_hours": 0 < self.max_session_hours <= 2400,
            "pressure_cuts": len(self.pressure_cuts) == 3
            and list(self.pressure_cuts) == sorted(self.pressure_cuts),
            "alpha": 0 < self.alpha < 1,
            "fast_reach_m": self.fast_reach_m > 0,
            "priority_percentile": isinstance(self.priority_percentile, int)
            and 0 <= self.priority_percentile <= 100,
            **{
                name: not isinstance(getattr(self, name), str)
                for name in ("minute_operators", "excluded_districts")
            },
            **{
                name: getattr(self, name) >= 0
                for name in ("snap_tolerance_m", "cover_radius_m", "corridor_m")
            },
            **{
                name: getattr(self, name) >= 1
                for name in ("neighbours", "max_neighbours", "permutations", "clusters")
            },
        }
        if invalid := [
            f"{name}={getattr(self, name)!r}"
            for name, is_valid in checks.items()
            if not is_valid
        ]:
            raise ValueError(f"invalid settings: {', '.join(invalid)}")


DEFAULTS = Settings()
