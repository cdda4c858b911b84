"""Clean, normalize and compare catalog entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import (
    DEFAULT_CONFIG,
    NUMBER_FILL_VALUE,
    TEXT_FILL_VALUE,
    DatasetConfig,
)
from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.functions.text import (
    dataset_label,
    extract_locality,
    to_fixed_width,
    null_if_empty,
)
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import lookup_join
from gaugeflow.schemas import ENTRY_KEY

# Fields compared to detect an update. lon and lat are excluded because they are derived from x and y.
_COMPARED_FIELDS = ("name", "x", "y", "river", "altitude", "area", "dispo")


def nullify_non_finite(entries: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. Spark would otherwise treat NaN as the largest number."""
    return entries.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in entries.dtypes
            if dtype == "double"
        }
    )


def get_first_entries(
    entries: DataFrame, *columns: str, per: tuple[str, ...] = ("station_id",)
) -> DataFrame:
    """Return `columns` from the first entry of each `per` group, ordered by (basin_code, row_pos)."""
    first_entry = F.min_by(F.struct(*columns), F.struct(*ENTRY_KEY)).alias("first")
    return nullify_non_finite(
        entries.groupBy(*per).agg(first_entry).select(*per, "first.*")
    )


def get_station_positions(entries: DataFrame) -> DataFrame:
    """Return the `x` and `y` of each station's first entry, dropping stations where either is missing."""
    return get_first_entries(entries, "x", "y").dropna()


def join_basin_name(entries: DataFrame, basins: DataFrame) -> DataFrame:
    """Add `basin_name` to each entry, or null if its basin has no name."""
    return lookup_join(
        entries, basins.select("basin_code", "basin_name"), ["basin_code"], "left"
    )


def union_catalogs(**catalogs: DataFrame) -> DataFrame:
    """Union catalogs without deduplicating, recording each catalog's name in a `source` column."""
    tagged_catalogs = (
        entries.select(F.lit(source).alias("source"), "*")
        for source, entries in catalogs.items()
    )
    return nullify_non_finite(union_all(*tagged_catalogs))


def normalize_station_names(entries: DataFrame) -> DataFrame:
    """Extract the locality from `name`, then format `name` and `river` as dataset labels."""
    return entries.withColumns(
        {
            "name": dataset_label(extract_locality(F.col("name"))),
            "river": dataset_label(F.col("river")),
        }
    )


def project_station(
    entries: DataFrame, config: DatasetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Format the text and numeric fields of each entry as the dataset's station metadata."""
    return normalize_station_names(nullify_non_finite(entries)).withColumns(
        {
            "country": to_fixed_width(F.col("country")),
            "file_date": F.lit(f"{config.file_date:%d-%m-%Y}"),
        }
    )


def fill_sentinels(entries: DataFrame) -> DataFrame:
    """Replace missing names, missing numbers and negative areas with sentinel fill values."""
    text_columns = {name: null_if_empty(F.col(name)) for name in ("name", "river")}
    cleaned = nullify_non_finite(entries).withColumns(
        text_columns | {"area": F.when(F.col("area") >= 0, F.col("area"))}
    )
    return cleaned.fillna(TEXT_FILL_VALUE).fillna(
        NUMBER_FILL_VALUE, ["altitude", "area", "lat", "lon"]
    )


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two catalogs, classifying each (basin, station) as insert, update, same, delete or untouched.

    A station is only marked as deleted if its basin has entries in the new catalog.
    """
    join_keys = ("basin_code", "station_id")

    def build_snapshot(entries: DataFrame, alias: str) -> DataFrame:
        deduplicated = get_first_entries(
            entries, *_COMPARED_FIELDS, per=join_keys
        ).replace("", None, ["name", "river", "dispo"])
        return deduplicated.select(*join_keys, F.struct(*_COMPARED_FIELDS).alias(alias))

    def field_name_if_changed(field: str) -> Column:
        differs = ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
        return F.when(
            F.col("old").isNotNull() & F.col("new").isNotNull() & differs, field
        )

    refreshed_basins = new.select(
        "basin_code", F.lit(True).alias("refreshed")
    ).distinct()
    old_snapshot = lookup_join(
        build_snapshot(old, "old"), refreshed_basins, ["basin_code"], "left"
    )
    changed_fields = F.array_compact(
        F.array(*map(field_name_if_changed, _COMPARED_FIELDS))
    )
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(
            F.col("new").isNull(),
            F.when(F.col("refreshed"), "delete").otherwise("untouched"),
        )
        .when(F.size(changed_fields) > 0, "update")
        .otherwise("same")
    )
    return old_snapshot.join(
        build_snapshot(new, "new"), list(join_keys), "full"
    ).select(
        *join_keys,
        change_kind.alias("change_kind"),
        changed_fields.alias("changed_fields"),
        *(
            F.coalesce("new", "old")[field].alias(field)
            for field in ("name", "x", "y", "area")
        ),
    )


def replace_basins(old: DataFrame, new: DataFrame) -> DataFrame:
    """Overwrite every basin present in `new`, keeping the entries of all other basins from `old`."""
    retained_entries = lookup_join(
        old, new.select("basin_code").distinct(), ["basin_code"], "left_anti"
    )
    return new.unionByName(retained_entries)
