"""Configuration for the discharge dataset. The defaults describe the French gauge network."""

from dataclasses import dataclass
from datetime import date

MID_MONTH_DAY = 15
COUNTRY = "FR"
LABEL_WIDTH = 60

# Sentinel values for missing data in files whose readers do not support nulls.
SERIES_FILL_VALUE = 1e20
NUMBER_FILL_VALUE = -999.0
TEXT_FILL_VALUE = "XXX"


@dataclass(frozen=True)
class Bounds:
    """Bounding box of expected station locations, in WGS84 degrees. Bounds are inclusive."""

    west: float = -9.0
    east: float = 13.0
    south: float = 3.0
    north: float = 54.0

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(f"{self} is empty")


@dataclass(frozen=True)
class Calendar:
    """Time axis of the dataset: the 15th of every month over a range of full years."""

    first_year: int = 1807
    last_year: int = 2020

    def __post_init__(self) -> None:
        if not 1 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(f"{self} is not a range of years")

    @property
    def epoch(self) -> date:
        return date(self.first_year, 1, MID_MONTH_DAY)

    @property
    def first_month(self) -> int:
        """Month number of the first time step, in months since January of year 0."""
        return 12 * self.first_year

    @property
    def n_months(self) -> int:
        return 12 * (self.last_year - self.first_year + 1)

    @property
    def time_units(self) -> str:
        return f"seconds since {self.epoch.isoformat()} 00:00:00"


@dataclass(frozen=True)
class DatasetConfig:
    """Station filters, time range and metadata of the dataset.

    Both dates are configured rather than read from the system clock, so reruns publish identical content.
    """

    min_area: float = 100.0
    bounds: Bounds = Bounds()
    calendar: Calendar = Calendar()
    file_date: date = date(2021, 1, 19)
    conversion_date: date = date(2020, 1, 19)
    title: str = "Monthly river discharge of France"
    source: str = "French national hydrometry portal"


DEFAULT_CONFIG = DatasetConfig()
