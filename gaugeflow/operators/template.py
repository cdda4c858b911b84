"""Conform the dataset to the variables, types and attributes of an output template.

Each variable maps to a column, with its definition in the field metadata. Parquet stores that metadata
in every file, so the output is self-describing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from gaugeflow.config import NUMBER_FILL_VALUE, SERIES_FILL_VALUE, Calendar
from gaugeflow.relational.rows import union_all
from gaugeflow.sources.tables import InputError

TIME, STATIONS = "time", "stations"

# Mappings from template variable name to source column name.
SERIES_VARIABLES = {"hydrographs": "hydrograph", "mergedhydro": "hydrograph"}
TIME_VARIABLES = {"time": "time_seconds"}
STATION_VARIABLES = {
    "number": "number",
    "name": "name",
    "river": "river",
    "country": "country",
    "altitude": "altitude",
    "area": "area",
    "lat": "lat",
    "lon": "lon",
    "WMOreg": "wmo_reg",
    "WMOsubreg": "wmo_subreg",
    "LastUpdate": "last_update",
    "FileDate": "file_date",
    **SERIES_VARIABLES,
}

# Template variables excluded from the dataset, and the fill values used instead of the template's.
_DROPPED_VARIABLES = ("calculatedhydro", "flags", "alt_hydrograph", "alternative_index")
_FILL_VALUES = {
    **dict.fromkeys([*TIME_VARIABLES, *SERIES_VARIABLES], SERIES_FILL_VALUE),
    "area": NUMBER_FILL_VALUE,
}

_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "char": "string",
}

# Each variable becomes a column, so cap the template size to keep the schema width manageable.
_MAX_VARIABLES = 10_000


@dataclass(frozen=True)
class TemplateVariable:
    var_name: str
    var_pos: int | None
    dtype: str
    dims: list[str]
    attrs: list[str]
    fill_value: float | None

    @property
    def axis(self) -> str | None:
        """The axis whose table stores this variable. Series are stored as arrays on the station axis."""
        return next((axis for axis in (STATIONS, TIME) if axis in self.dims), None)


def _parse_variable(row: Row, calendar: Calendar) -> TemplateVariable:
    if row.dtype not in _SPARK_TYPES:
        raise InputError(
            f"Template variable {row.var_name} has the unknown type {row.dtype}"
        )
    overrides = {"units": calendar.time_units} if row.var_name in TIME_VARIABLES else {}
    non_null_attrs = (
        pair for pair in row.attrs if pair is not None and None not in tuple(pair)
    )
    attrs = sorted(
        f"{name}={overrides.get(name, value)}"
        for name, value in non_null_attrs
        if name != "_FillValue"
    )
    return TemplateVariable(
        row.var_name,
        row.var_pos,
        row.dtype,
        row.dims,
        attrs,
        _FILL_VALUES.get(row.var_name),
    )


def get_dataset_variables(
    template: DataFrame | None, calendar: Calendar
) -> list[TemplateVariable]:
    """Return the variables to store, in template order. Both series variables are added if the template lacks them."""
    rows = [] if template is None else template.take(_MAX_VARIABLES + 1)
    if template is not None and not rows:
        raise InputError("The template has no rows")
    if len(rows) > _MAX_VARIABLES:
        raise InputError(f"The template has more than {_MAX_VARIABLES} variables")
    rows.sort(key=lambda row: (row.var_pos, row.var_name))
    variables = {
        row.var_name: _parse_variable(row, calendar)
        for row in rows
        if row.var_name not in _DROPPED_VARIABLES
    }
    for name in SERIES_VARIABLES:
        variables.setdefault(
            name,
            TemplateVariable(
                name, None, "float64", [TIME, STATIONS], [], SERIES_FILL_VALUE
            ),
        )
    return list(variables.values())


def conform_to_template(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[TemplateVariable],
    source_columns: Mapping[str, str],
) -> DataFrame:
    """Select `keys` and one typed column per variable, taken from `source_columns` or null if unmapped."""
    columns = list(keys)
    used_names = {key.lower() for key in keys}
    for variable in variables:
        data_type = _SPARK_TYPES[variable.dtype]
        if TIME in variable.dims and STATIONS in variable.dims:
            data_type = f"array<{data_type}>"
        # Spark column names are case-insensitive, unlike template names. The metadata keeps the exact name.
        name = variable.var_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        values = (
            F.col(source_columns[variable.var_name])
            if variable.var_name in source_columns
            else F.lit(None)
        )
        metadata = {
            key: value for key, value in asdict(variable).items() if value is not None
        }
        columns.append(values.cast(data_type).alias(name, metadata=metadata))
    return df.select(*columns)


def get_stored_variables(table: DataFrame) -> list[TemplateVariable]:
    """Read the variable definitions from the field metadata of a table built by `conform_to_template`."""
    field_metadata = (
        field.metadata for field in table.schema if "var_name" in field.metadata
    )
    return [
        TemplateVariable(**{"var_pos": None, "fill_value": None} | metadata)
        for metadata in field_metadata
    ]


def describe_variables(*tables: DataFrame) -> DataFrame:
    """Return one row per template variable in the stored tables, with its metadata and non-null value count."""

    def build_summary_struct(index: int, field: StructField) -> Column:
        values = F.col(f"_{index}")
        metadata = field.metadata
        is_series = isinstance(field.dataType, ArrayType)
        n_filled = (
            F.sum(F.array_size(F.array_compact(values)))
            if is_series
            else F.count(values)
        )
        return F.struct(
            F.lit(metadata["var_name"]).alias("var_name"),
            F.lit(metadata["var_pos"]).cast("int").alias("var_pos"),
            F.lit(metadata["dtype"]).alias("dtype"),
            F.lit(metadata["dims"]).cast("array<string>").alias("dims"),
            F.lit(metadata["attrs"]).cast("array<string>").alias("attrs"),
            F.lit(metadata.get("fill_value")).cast("double").alias("fill_value"),
            F.coalesce(n_filled, F.lit(0)).alias("n_filled"),
        )

    summaries = []
    for table in tables:
        structs = [
            build_summary_struct(i, field)
            for i, field in enumerate(table.schema)
            if "var_pos" in field.metadata
        ]
        if structs:
            positional_df = table.toDF(
                *(f"_{index}" for index in range(len(table.columns)))
            )
            summaries.append(
                positional_df.agg(F.array(*structs).alias("rows")).select(
                    F.inline("rows")
                )
            )
    return union_all(*summaries)
