import csv
import io
import string
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow import Bounds, Calendar
from gaugeflow.functions import codes, dates, delimited, numbers, text
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES
from gaugeflow.functions.projection import LAMBERT_93, LAMBERT_II_EXTENDED, with_lon_lat
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DATE, DOUBLE, INT, TEXT, record


def apply_column_function(spark, function, values, data_type=TEXT) -> list:
    df = create_literal_df(
        spark, [(value,) for value in values], record(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, cases: dict, data_type=TEXT) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_numeral_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        "12.4": 12.4,
        "-3.2": -3.2,
        " +7 ": 7,
        "12.": 12,
        ".5": 0.5,
        "1e-3": 0.001,
    }
    invalid_inputs = [
        "-",
        "",
        ".",
        "12,4",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert_maps(
        spark, numbers.parse_numeral, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_clean_measure_strips_units_but_not_non_breaking_spaces(spark):
    cases = {
        " : 1 250 km²": 1250,
        " : \n\t210 m": 210,
        " : -3 m": -3,
        " : m": None,
        " : 1 250 km²": None,
    }
    assert_maps(spark, numbers.clean_measure, cases)


def test_station_names_are_normalized_to_locality_labels(spark):
    cases = {
        "La Dorvelle à Saint-Éclœuze [Pont bas_vif]": "Saint-ecluze [pont Bas vif]",
        "La Sarthe au Mans": "Mans",
        "Le Ru au Bois à Évry": "Evry",
        "La Seine aux Andelys": "La Seine Aux Andelys",
        "Le Ru à Pont à Mousson": "Pont A Mousson",
        " à Nulle \t Part": "A Nulle Part",
        " à Ru au Gué à Sec": "Gue A Sec",
        "Le Ru à Évry": "Le Ru A Evry",
        "Le Ru à œ x": " X",
        "Le Ru à " + "a" * 59 + " b": "A" + "a" * 58 + " ",
        "Le Ru à ": "",
        None: None,
    }
    assert_maps(
        spark, lambda name: text.dataset_label(text.extract_locality(name)), cases
    )


def test_dataset_label_matches_unicodedata_for_latin_characters(spark):
    def compute_expected_label(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", string.capwords(value))
        return "".join(filter(str.isascii, decomposed)).replace("_", " ")

    samples = [
        f"{chr(code)}aB b{chr(code)}C"
        for code in (*range(0x20, 0x3100), *range(0xFB00, 0xFB07))
    ]
    assert_maps(
        spark,
        text.dataset_label,
        {sample: compute_expected_label(sample) for sample in samples},
    )


def test_dates_must_be_valid_and_zero_padded(spark):
    valid_cases = {
        "15/04/1987": date(1987, 4, 15),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "29/02/1900",
        "31/04/2001",
        "1/4/1987",
        "1987-04-15",
        "15/04/1987 ",
        "15/01/0000",
        "15/13/2000",
        "",
    ]
    assert_maps(spark, dates.parse_day, valid_cases | dict.fromkeys(invalid_inputs))
    assert_maps(
        spark,
        lambda day: dates.format_day(day, "-"),
        {date(987, 4, 5): "05-04-0987", None: None},
        DATE,
    )


def test_seconds_since_epoch_uses_gregorian_calendar(spark):
    cases = {
        date(1807, 1, 15): 0,
        date(1807, 2, 15): 2_678_400,
        date(2020, 12, 15): 6_750_604_800,
    }
    assert_maps(
        spark, lambda day: dates.seconds_since_epoch(day, Calendar().epoch), cases, DATE
    )


def test_station_numbers_descend_and_are_null_outside_region_range(spark):
    cases = {0: 6199998, 1: 6199997, 9998: 6190000, 9999: None}
    assert_maps(
        spark,
        lambda position: codes.compute_station_number(F.lit(619), position),
        cases,
        INT,
    )


def test_subregion_above_99_overflows_into_region(spark):
    def round_trip_region_code(subregion):
        return F.array(*codes.split_region_code(codes.region_code(F.lit(3), subregion)))

    assert_maps(spark, round_trip_region_code, {19: [3, 19], 119: [4, 19]}, INT)


@pytest.mark.parametrize(
    "grid, known",
    [
        (
            LAMBERT_II_EXTENDED,
            {
                (600000, 2200000): (2.336534, 46.799949),
                (7400449, 2169131): (68.77996973785379, 19.875782901677443),
                (457981, 6634179): (-4.778789991887022, 82.79907990006255),
                (523505, 6581831): (-1.3806430271164214, 82.49826381788834),
                (600000, None): (None, None),
            },
        ),
        (LAMBERT_93, {(700000, 6600000): (3.0, 46.5)}),
    ],
)
def test_reprojection_matches_reference_coordinates(spark, grid, known):
    for x, y, lon, lat in with_lon_lat(
        create_literal_df(spark, known, record(x=DOUBLE, y=DOUBLE)), grid
    ).collect():
        assert (lon, lat) == pytest.approx(known[x, y], abs=1e-6)


def test_extreme_coordinates_reproject_within_lon_lat_bounds(spark):
    extreme_df = create_literal_df(
        spark,
        [(600000, 8199695.768001863), (0, 3e7), (-1e300, 1e300)],
        record(x=DOUBLE, y=DOUBLE),
    )
    assert all(
        abs(row.lon) <= 180 and abs(row.lat) <= 90
        for row in with_lon_lat(extreme_df).collect()
    )


records = st.lists(
    st.lists(st.text('ab ;"\r\né', max_size=6), min_size=2, max_size=4), max_size=4
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    files=st.lists(
        st.tuples(records, st.sampled_from(["\n", "\r\n"])), min_size=5, max_size=20
    )
)
def test_csv_parsing_round_trips_stdlib_writer_output(spark, files):
    def serialize_csv(rows: list, line_terminator: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator=line_terminator).writerows(
            rows
        )
        return buffer.getvalue()

    def parse_csv(file_text):
        return F.transform(delimited.split_records(file_text), delimited.split_fields)

    assert apply_column_function(
        spark, parse_csv, [serialize_csv(*file) for file in files]
    ) == [rows for rows, _ in files]


def test_key_from_path_requires_exact_pattern_match(spark):
    invalid_paths = [
        "META/BASSIN_K.csv.tmp",
        "META/notes.txt",
        "META/old/BASSIN_K.csv",
        "x/META/BASSIN_K.csv",
        "OUTPUT/K.csv",
    ]
    assert_maps(
        spark,
        CATALOG_FILES.key_from_path,
        {"META/BASSIN_K 1.csv": "K 1"} | dict.fromkeys(invalid_paths),
    )


def test_path_of_uses_code_verbatim_or_returns_null_for_invalid_file_names(spark):
    paths_by_code = {
        code: f"OUTPUT/{code}.csv"
        for code in ["K1", "_x", ".x", "..", "c:d", "50%", "%2F", "%25", "a\nb", ""]
    }
    assert_maps(
        spark,
        SERIES_FILES.path_of,
        paths_by_code | dict.fromkeys(["../up", "a/b", "nul\0", "é" * 126]),
    )
    assert apply_column_function(
        spark, SERIES_FILES.key_from_path, list(paths_by_code.values())
    ) == list(paths_by_code)


def test_invalid_config_raises_value_error():
    with pytest.raises(ValueError):
        Calendar(2020, 1807)
    with pytest.raises(ValueError):
        Bounds(west=13, east=-9)
