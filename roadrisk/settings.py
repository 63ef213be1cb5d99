"""Constants and thresholds for hotspot detection and danger scoring."""

from dataclasses import dataclass

POTHOLE_DAMAGE_TYPE = "D40"
PORTAL_SOURCE = "city_311"
MIN_SEVERITY = 1
MAX_SEVERITY = 5
SCORE_DECIMALS = 6

# Added to every edge's danger to keep weights positive even when the base danger is zero.
DANGER_EPSILON = 1e-9

# About 1 cm. With smaller cells, the number of cells per grid row would overflow 32 bits.
MIN_CELL_SIZE = 1e-7

# Urban driving speed of 30 km/h.
SPEED_MPS = 8.33


@dataclass(frozen=True)
class RiskRules:
    """Parameters for detecting hotspots from reports and deriving edge weights from them.

    Attributes:
        site_size: side length in degrees of a site, the fine cell used to deduplicate reports of
            the same defect.
        cell_size: side length in degrees of the grid cell in which defects are counted.
        min_count: minimum defect count for a cell to be a hotspot.
        min_severity: minimum mean severity for a cell to be a hotspot.
        count_weight: weight of the defect count in a hotspot's score.
        severity_weight: weight of the mean severity in a hotspot's score.
        base_danger: danger assigned to roads outside any hotspot.
    """

    site_size: float = 0.00005
    cell_size: float = 0.001
    min_count: int = 3
    min_severity: float = 2.0
    count_weight: float = 0.6
    severity_weight: float = 0.4
    base_danger: float = 0.05

    def __post_init__(self) -> None:
        if not (self.site_size >= MIN_CELL_SIZE and self.cell_size >= MIN_CELL_SIZE):
            raise ValueError(
                f"site_size and cell_size must be at least {MIN_CELL_SIZE} degrees"
            )
        if min(self.count_weight, self.severity_weight, self.base_danger) < 0:
            raise ValueError("weights and base_danger must not be negative")


DEFAULT_RULES = RiskRules()
