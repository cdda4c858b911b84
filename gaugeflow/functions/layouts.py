"""Parsers for each type of portal page. Each returns null if the page does not match its expected layout.

`TagIndex` extracts raw strings from entire Arrow batches of pages; Spark then decodes and casts them.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from gaugeflow.functions.arrays import bind
from gaugeflow.functions.markup import decode_entities
from gaugeflow.functions.numbers import clean_measure, parse_numeral
from gaugeflow.functions.tags import ChildElements, Spans, TagIndex
from gaugeflow.functions.text import null_if_empty, strip_label_separator
from gaugeflow.schemas import INT, TEXT, record

# Selectors and zero-based element positions in the portal's pages.
_CONTENT_ID = "content"
_BASIN_SELECT_NAME = "bassin_hydrographique"
_LOCATION_HEADING = "<h3>Localisation</h3>"
_RESULT_DIV_INDEX = 2
_LISTING_TABLE = 1
_LISTING_HEADER_ROWS = 1
_CODE_CELL = 0
_NAME_CELL = 1
_AVAILABILITY_CELL = 4
_DESCRIPTION_DIV, _RIVER_TEXT = 0, 2
_GRID_HEADER_ROWS = 2
_YEAR_CELL = 1
_JANUARY_CELL = 2
_SUMMARY_CELLS = 2
_VALUE_INPUT = 5

_TAG_OR_COMMENT_PATTERN = r'</?[a-z](?:[^>"]|"[^"]*")*>|<!--[^>]*>'

# Bytes of HTML scanned per chunk, sized so the working arrays fit in the CPU cache.
_SCAN_BATCH_BYTES = 1 << 20


def _extract_from_html(
    html: Column, extractor: Callable[[TagIndex], pa.Array], result_type: DataType
) -> Column:
    @F.arrow_udf(result_type)
    def scan_tags(pages: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy())
            // _SCAN_BATCH_BYTES
        )
        boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(pages)]
        return pa.concat_arrays(
            [
                extractor(TagIndex(pages[start:stop]))
                for start, stop in pairwise(boundaries)
            ]
        )

    return scan_tags(html)


def _build_struct_array(
    fields: dict[str, pa.Array], is_valid: np.ndarray | None = None
) -> pa.Array:
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=_build_null_mask(is_valid)
    )


def _build_list_array(
    values: pa.Array, counts: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), values, mask=_build_null_mask(is_valid)
    )


def _build_null_mask(is_valid: np.ndarray | None) -> pa.Array | None:
    return None if is_valid is None else pa.array(~is_valid)


def _at(values: pa.Array, group_sizes: np.ndarray, index: int) -> pa.Array:
    """Return the value at `index` in each group, or null if out of range. A negative index counts from the end."""
    offsets = np.where(index < 0, group_sizes + index, index)
    return values.take(
        pa.array(
            np.cumsum(group_sizes) - group_sizes + offsets,
            mask=(offsets < 0) | (offsets >= group_sizes),
        )
    )


def _column(
    cells: ChildElements, index: int, extractor: Callable[[Spans], pa.Array]
) -> pa.Array:
    return _at(
        extractor(cells.spans.take(cells.index == index)),
        (cells.counts > index).astype(int),
        0,
    )


def _collect_table_rows(
    table: Spans, rows: ChildElements, values: pa.Array, is_malformed: np.ndarray
) -> pa.Array:
    """Collect the rows of each table into a list, or null if the table is missing or any row is malformed."""
    is_valid = table.found & (
        np.bincount(rows.parent[is_malformed], minlength=len(rows.counts)) == 0
    )
    return _build_list_array(
        values.filter(is_valid[rows.parent]), rows.counts * is_valid, is_valid
    )


def _extract_options(tags: TagIndex) -> pa.Array:
    select = tags.select_by_name(_BASIN_SELECT_NAME)
    options = tags.items(select, "option")
    fields = {
        "basin_code": tags.attribute(options.spans, "value"),
        "basin_name": tags.inner_markup(options.spans),
    }
    return _build_list_array(_build_struct_array(fields), options.counts, select.found)


def search_options(html: Column) -> Column:
    """Parse the basin options of a search page into an array of (basin_code, basin_name)."""
    options = _extract_from_html(
        html, _extract_options, ArrayType(record(basin_code=TEXT, basin_name=TEXT))
    )
    return F.filter(options, lambda option: option["basin_code"] != "")


def _extract_stations(tags: TagIndex) -> pa.Array:
    table = tags.element(
        tags.element(tags.div_by_id(_CONTENT_ID), "form"), "table", _LISTING_TABLE
    )
    rows = tags.items(table, "tr", _LISTING_HEADER_ROWS)
    cells = tags.items(rows.spans, "td")
    fields = {
        "station_id": _column(
            cells, _CODE_CELL, lambda cell: tags.attribute(cell, "id")
        ),
        "name": _column(cells, _NAME_CELL, tags.inner_markup),
        "dispo": _column(cells, _AVAILABILITY_CELL, tags.inner_markup),
    }
    is_missing_id = pc.binary_length(fields["station_id"]).fill_null(0).to_numpy() == 0
    return _collect_table_rows(
        table,
        rows,
        _build_struct_array(fields),
        is_missing_id | (cells.counts <= _AVAILABILITY_CELL),
    )


def listing_rows(html: Column) -> Column:
    """Parse the stations on a listing page into an array of (station_id, name, dispo), in page order."""
    return _extract_from_html(
        html,
        _extract_stations,
        ArrayType(record(station_id=TEXT, name=TEXT, dispo=TEXT)),
    )


def _extract_sheet_texts(tags: TagIndex) -> pa.Array:
    cells = tags.items(tags.after(_LOCATION_HEADING), "td")
    coordinates = pc.replace_substring_regex(
        tags.inner_markup(cells.spans), _TAG_OR_COMMENT_PATTERN, ""
    )
    is_non_empty = pc.binary_length(coordinates).to_numpy() > 0
    description, text_page_ids = tags.paragraph_texts(
        tags.div_by_id(_CONTENT_ID, _RESULT_DIV_INDEX, _DESCRIPTION_DIV)
    )
    n_cells, n_texts = (
        np.bincount(ids, minlength=len(cells.counts))
        for ids in (cells.parent[is_non_empty], text_page_ids)
    )
    fields = {
        "x": _at(coordinates.filter(is_non_empty), n_cells, 0),
        "y": _at(coordinates.filter(is_non_empty), n_cells, 1),
        "river": _at(description, n_texts, _RIVER_TEXT),
        "altitude": _at(description, n_texts, -2),
        "area": _at(description, n_texts, -1),
    }
    return _build_struct_array(fields, (n_cells >= 2) & (n_texts > _RIVER_TEXT))


def sheet_fields(html: Column) -> Column:
    """Parse a station sheet into a struct of (x, y, river, altitude, area)."""
    parsers = {
        "x": parse_numeral,
        "y": parse_numeral,
        "river": lambda text: null_if_empty(strip_label_separator(text)),
        "altitude": clean_measure,
        "area": clean_measure,
    }

    def parse_fields(raw_fields: Column) -> Column:
        fields = (
            bind(decode_entities(raw_fields[name]), parse).alias(name)
            for name, parse in parsers.items()
        )
        return F.when(raw_fields.isNotNull(), F.struct(*fields))

    return bind(
        _extract_from_html(
            html, _extract_sheet_texts, record(**dict.fromkeys(parsers, TEXT))
        ),
        parse_fields,
    )


def _extract_grid_texts(tags: TagIndex) -> pa.Array:
    table = tags.element(tags.div_by_id(_CONTENT_ID, _RESULT_DIV_INDEX), "table")
    rows = tags.items(table, "tr", _GRID_HEADER_ROWS)
    cells = tags.items(rows.spans, "td")
    year_matches = pc.extract_regex(
        _column(cells, _YEAR_CELL, tags.inner_markup),
        r"\A\s*(?P<year>[1-9][0-9]{3})\s*\z",
    )
    years = pc.struct_field(year_matches, 0).cast(pa.int32())
    is_before_summary = cells.index < cells.counts[cells.parent] - _SUMMARY_CELLS
    is_month = (
        (cells.index >= _JANUARY_CELL) & (cells.index % 2 == 0) & is_before_summary
    )
    inputs = tags.element(cells.spans.take(is_month), "input", _VALUE_INPUT)
    row_ids = cells.parent[is_month]
    n_months, n_inputs = (
        np.bincount(ids, minlength=len(years))
        for ids in (row_ids, row_ids[inputs.found])
    )
    is_malformed = (
        (years.fill_null(0).to_numpy() == 0) | (n_months > 12) | (n_inputs < n_months)
    )
    fields = {
        "obs_year": years,
        "values": _build_list_array(tags.attribute(inputs, "value"), n_months),
    }
    return _collect_table_rows(table, rows, _build_struct_array(fields), is_malformed)


def grid_rows(html: Column) -> Column:
    """Parse a discharge grid into an array of (obs_year, monthly discharges starting in January), in page order."""

    def parse_row(row: Column) -> Column:
        discharges = F.transform(row["values"], parse_numeral)
        return F.struct(
            row["obs_year"].alias("obs_year"), discharges.alias("discharges")
        )

    return F.transform(
        _extract_from_html(
            html,
            _extract_grid_texts,
            ArrayType(record(obs_year=INT, values=ArrayType(TEXT))),
        ),
        parse_row,
    )
