"""Mapping between basin or station codes and file paths in an archive directory."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name length limit on common file systems.
_MAX_FILENAME_BYTES = 255


@dataclass(frozen=True)
class CsvFileSpec:
    """Specification for CSV files named `<directory>/<prefix><code>.csv` that share the same header line."""

    directory: str
    prefix: str
    key: str
    header: str

    def path_of(self, code: Column) -> Column:
        """Build the relative path for a code without escaping it. Returns null if the file name would be invalid."""
        filename = F.concat(F.lit(self.prefix), code, F.lit(".csv"))
        is_valid = ~filename.rlike(r"[/\x00]") & (
            F.octet_length(filename) <= _MAX_FILENAME_BYTES
        )
        return F.when(is_valid, F.concat(F.lit(f"{self.directory}/"), filename))

    def key_from_path(self, path: Column) -> Column:
        """Extract the code from a relative path. Returns null if the path does not match this spec."""
        return F.get(
            F.regexp_extract_all(
                path, F.lit(rf"\A{self.directory}/{self.prefix}([^/]*)\.csv\z"), 1
            ),
            0,
        )


CATALOG_FILES = CsvFileSpec(
    "META",
    "BASSIN_",
    "basin_code",
    ";name;lon;lat;x;y;river;altitude;area;country;dispo",
)
SERIES_FILES = CsvFileSpec("OUTPUT", "", "station_id", ";0")
