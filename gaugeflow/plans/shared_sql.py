"""Common table expressions (CTEs) shared by the DuckDB versions of the queries.

They favour the simplest formulation of each rule, including all-pairs comparisons,
and are intended for tables that fit on a single machine.
"""


def finite_or_null_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number_sql(text: str) -> str:
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"(CASE WHEN {is_numeric} THEN {finite_or_null_sql(f'try_cast({text} AS DOUBLE)')} END)"


def label(text: str) -> str:
    words = rf"regexp_extract_all({text}, '[^\s\pZ\x0B\x85]+')"
    capitalized = f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    ascii_text = rf"regexp_replace(strip_accents(coalesce({capitalized}, '')), '[^\x00-\x7F]', '', 'g')"
    return f"(CASE WHEN {text} IS NOT NULL THEN left(replace({ascii_text}, '_', ' '), 60) END)"


PLACE_NAME_EXPR = """(CASE WHEN instr(name, ' à ') > 1 THEN substr(name, instr(name, ' à ') + 3)
                 WHEN instr(name, ' au ') > 1 THEN substr(name, instr(name, ' au ') + 4) ELSE name END)"""

OUT_OF_BOUNDS_PREDICATE = "coalesce(lon < -9 OR lon > 13 OR lat < 3 OR lat > 54, false)"

# Cone constant n, radius c, pole (xs, ys), central meridian, ellipsoid (a, e) and datum shift to WGS84.
LAMBERT_II_EXTENDED = """0.7289686274214116e0 AS n, 11745793.393435026e0 AS c, 600000e0 AS xs,
    8199695.768001865e0 AS ys, 2.33722917e0 AS meridian, 6378249.2e0 AS a, 0.08248325676341796e0 AS e,
    -168e0 AS dx, -60e0 AS dy, 320e0 AS dz"""
LAMBERT_93 = """0.7256077650532695e0 AS n, 11754255.42609601e0 AS c, 700000e0 AS xs,
    12655612.049875997e0 AS ys, 3e0 AS meridian, 6378137e0 AS a, 0.08181919104281579e0 AS e,
    0e0 AS dx, 0e0 AS dy, 0e0 AS dz"""


def lambert_to_degrees_cte(source: str, projection: str = LAMBERT_II_EXTENDED) -> str:
    """Build the `degrees(x, y, lon, lat)` CTE that converts the Lambert coordinates in `source` to WGS84.

    The latitudes on both the source and WGS84 ellipsoids are solved iteratively.
    """
    return f"""
on_grid AS (SELECT DISTINCT x, y, {projection} FROM {source} WHERE x IS NOT NULL AND y IS NOT NULL),
on_ellipsoid AS (
    SELECT *, radians(meridian) + atan2(x - xs, ys - y) / n AS lam,
           list_reduce(range(12)::DOUBLE[], lambda phi, step: 2 * atan(
               pow(c / sqrt((x - xs) ** 2 + (y - ys) ** 2), 1 / n)
               * pow((1 + e * sin(phi)) / (1 - e * sin(phi)), e / 2)) - pi() / 2) AS phi
    FROM on_grid
),
geocentric AS (
    SELECT x, y, a / sqrt(1 - (e * sin(phi)) ** 2) AS nu,
           nu * cos(phi) * cos(lam) + dx AS gx, nu * cos(phi) * sin(lam) + dy AS gy,
           nu * (1 - e * e) * sin(phi) + dz AS gz, 0.0066943799901413165e0 AS e2
    FROM on_ellipsoid
),
degrees AS (
    SELECT x, y, degrees(atan2(gy, gx)) AS lon,
           degrees(list_reduce(range(12)::DOUBLE[], lambda phi, step: atan2(
               gz + e2 * 6378137 * sin(phi) / sqrt(1 - e2 * sin(phi) ** 2), sqrt(gx * gx + gy * gy)))) AS lat
    FROM geocentric
)"""


def latest_readings_cte(cte_name: str, source: str = "gauge_readings") -> str:
    return f"""
{cte_name} AS (
    SELECT station_id, obs_date, {finite_or_null_sql("discharge")} AS discharge, reading_id, fetched_at FROM {source}
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY reading_id DESC) = 1
)"""


ON_CALENDAR_PREDICATE = "day(obs_date) = 15 AND year(obs_date) BETWEEN 1807 AND 2020"

READINGS_CTES = f"""{latest_readings_cte("readings")},
monthly AS (
    SELECT station_id, obs_date, discharge, datediff('month', DATE '1807-01-15', obs_date)::INT AS time_index
    FROM readings WHERE discharge IS NOT NULL AND {ON_CALENDAR_PREDICATE}
),
lengths AS (SELECT station_id, count(*)::INT AS n_values FROM monthly GROUP BY ALL),
yearly AS (
    SELECT station_id, year(obs_date)::INT AS obs_year, avg(discharge) AS mean FROM monthly
    GROUP BY station_id, obs_year HAVING count(*) = 12 QUALIFY count(*) OVER (PARTITION BY station_id) >= 10
),
year_pairs AS (
    SELECT a.station_id, a.obs_year AS earlier, b.obs_year AS later,
           CASE WHEN abs(b.mean - a.mean) < 1e-9 THEN 0 ELSE b.mean - a.mean END AS change
    FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.obs_year < b.obs_year
),
calendar AS (
    SELECT i::INT AS time_index, (DATE '1807-01-15' + to_months(i::INT))::DATE AS obs_date FROM range(2568) t(i)
)"""

_FINITE_FIELDS = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}"
    for name in ("lon", "lat", "x", "y", "altitude", "area")
)

ENTRIES_CTES = f"""
entries AS (SELECT * REPLACE ({_FINITE_FIELDS}) FROM gauge_stations),
stations AS (FROM entries QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY basin_code, row_pos) = 1)"""


def classified(
    cte_name: str = "classified",
    entries_table: str = "entries",
    readings_table: str = "readings",
) -> str:
    return f"""
{cte_name} AS (
    SELECT e.*, coalesce(n, 0) AS n_valid, last_valid,
           CASE WHEN NOT coalesce(area > 100, false) THEN 'small_area'
                WHEN n IS NULL THEN 'no_data'
                WHEN {OUT_OF_BOUNDS_PREDICATE} THEN 'bad_location'
                WHEN e.station_id IN (SELECT station_id FROM denied_stations) THEN 'denied'
                ELSE 'kept' END AS status
    FROM {entries_table} e LEFT JOIN (
        SELECT station_id, count(*) AS n, max(obs_date) AS last_valid
        FROM {readings_table} WHERE discharge IS NOT NULL GROUP BY ALL
    ) USING (station_id)
)"""


SCREENING_CTES = f"""{ENTRIES_CTES}, {READINGS_CTES}, {classified()},
kept AS (FROM classified WHERE status = 'kept'),
kept_stations AS (FROM kept QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY basin_code, row_pos) = 1)"""

REGION_LAYER_CTES = """
edges AS (
    SELECT *, lon AS x1, lat AS y1,
           coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
           coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
    FROM region_vertices WINDOW ring AS (PARTITION BY poly_id, piece_no, ring_no ORDER BY seq)
),
codes AS (
    SELECT poly_id, wmo_reg, wmo_subreg FROM region_vertices
    QUALIFY row_number() OVER (PARTITION BY poly_id ORDER BY piece_no, ring_no, seq) = 1
)"""


def located(entries_table: str) -> str:
    """Build the CTEs that assign each entry to a single region.

    `inside` and `nearest` hold the polygon matches per coordinate; `located` holds the entries with their region.
    """
    return f"""{REGION_LAYER_CTES},
points AS (SELECT DISTINCT lon AS px, lat AS py FROM {entries_table} WHERE lon IS NOT NULL AND lat IS NOT NULL),
inside AS (
    SELECT px AS lon, py AS lat, poly_id FROM points JOIN edges ON py BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY px, py, poly_id
    HAVING count(*) FILTER ((y1 > py) != (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
       AND NOT bool_or((x2 - x1) * (py - y1) = (y2 - y1) * (px - x1)
                       AND px BETWEEN least(x1, x2) AND greatest(x1, x2))
),
gaps AS (
    SELECT px, py, poly_id, min(sqrt((x1 + t * (x2 - x1) - px) ** 2 + (y1 + t * (y2 - y1) - py) ** 2)) AS gap
    FROM (
        SELECT *, greatest(0, least(1, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                                       / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0))) AS t
        FROM points, edges WHERE ring_no = 0
    ) GROUP BY ALL
),
nearest AS (
    SELECT px AS lon, py AS lat, min(poly_id) AS poly_id, min(gap) AS distance_deg
    FROM (FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY px, py) + 1e-9) GROUP BY px, py
),
located AS (
    FROM (
        SELECT e.*, coalesce(container, nearest.poly_id) AS poly_id,
               CASE WHEN container IS NOT NULL THEN 'inside'
                    WHEN nearest.poly_id IS NOT NULL THEN 'nearest' ELSE 'none' END AS match_kind,
               CASE WHEN container IS NOT NULL THEN 0 ELSE nearest.distance_deg END AS distance_deg
        FROM {entries_table} e
        LEFT JOIN (SELECT lon, lat, min(poly_id) AS container FROM inside GROUP BY ALL) USING (lon, lat)
        LEFT JOIN nearest USING (lon, lat)
    ) LEFT JOIN codes USING (poly_id)
)"""


def _unnest_with_ordinality(list_expr: str, alias: str) -> str:
    return f"unnest({list_expr}) WITH ORDINALITY AS {alias}_list({alias}, {alias}_no)"


def _extract_tag_contents(html: str, tag: str) -> str:
    return f"regexp_extract_all({html}, '(?s)<{tag}(?: [^>]*)?>(.*?)</{tag}>', 1)"


def _decode_html_entities(text: str) -> str:
    """Build an expression that decodes the HTML entities used in the portal's sheet pages."""
    for entity, character in (
        ("sup2", "²"),
        ("eacute", "é"),
        ("#039", "''"),
        ("lt", "<"),
        ("gt", ">"),
    ):
        text = f"replace({text}, '&{entity};', '{character}')"
    return f"replace(replace({text}, '&nbsp;', chr(160)), '&amp;', '&')"


def _strip_units(text: str) -> str:
    return rf"replace(replace(replace(regexp_replace({text}, '[ \n\t]', '', 'g'), 'km²', ''), 'm', ''), ':', '')"


def _select_latest_pages(pages_table: str) -> str:
    return f"(FROM {pages_table} QUALIFY page_id = max(page_id) OVER (PARTITION BY page_key))"


_DIV_FRAGMENTS_EXPR = r"""string_split(regexp_replace(
    regexp_extract(html, '(?s)<div[^>]* id="content".*'), '(</?div)', chr(1) || '\1', 'g'), chr(1))[2:]"""
_BASIN_OPTIONS_EXPR = r"""regexp_extract_all(regexp_extract(
    html, '(?s)<select[^>]* name="bassin_hydrographique".*?</select>'), '(?s)<option.*?</option>')"""

PAGES_CTES = rf"""
fetches AS (SELECT DISTINCT * FROM portal_pages),
whole_pages AS (FROM fetches WHERE contains(html, '</html>') AND (page_key IS NOT NULL OR kind = 'search')),
pieces AS (
    SELECT page_id, piece_no, piece, piece LIKE '<div%' AS opens,
           sum(if(piece LIKE '<div%', 1, -1)) OVER (PARTITION BY page_id ORDER BY piece_no) AS depth
    FROM whole_pages, {_unnest_with_ordinality(_DIV_FRAGMENTS_EXPR, "piece")}
),
children AS (
    SELECT *, count(*) FILTER (opens AND depth = 2) OVER page AS child FROM pieces
    WINDOW page AS (PARTITION BY page_id ORDER BY piece_no) QUALIFY min(depth) OVER page > 0
),
parts AS (
    SELECT page_id, string_agg(piece, '' ORDER BY piece_no) AS content,
           string_agg(piece, '' ORDER BY piece_no) FILTER (child = 3 AND depth > 1) AS third_div,
           string_agg(piece, '' ORDER BY piece_no) FILTER (child = 3 AND inner_child = 1 AND depth = 3) AS about
    FROM (
        SELECT *, count(*) FILTER (opens AND depth = 3) OVER within AS inner_child FROM children
        WINDOW within AS (PARTITION BY page_id, child ORDER BY piece_no)
    ) GROUP BY page_id
),
searches AS (
    FROM whole_pages WHERE kind = 'search' AND regexp_matches(html, '<select[^>]* name="bassin_hydrographique"')
),
basins AS (
    SELECT regexp_extract(choice, '^[^>]* value="([^"]*)"', 1) AS basin_code,
           {_extract_tag_contents("choice", "option")}[1] AS basin_name, page_id
    FROM searches, {_unnest_with_ordinality(_BASIN_OPTIONS_EXPR, "choice")} WHERE basin_code != ''
    QUALIFY row_number() OVER (PARTITION BY basin_code ORDER BY page_id DESC, choice_no DESC) = 1
),
listings AS (
    SELECT page_id, page_key, list_transform(
        {_extract_tag_contents(_extract_tag_contents(_extract_tag_contents("content", "form") + "[1]", "table") + "[2]", "tr")}[2:],
        lambda tr: struct_pack(
            code := regexp_extract(regexp_extract(tr, '<td[^>]*>'), ' id="([^"]*)"', 1),
            cells := {_extract_tag_contents("tr", "td")})) AS shown
    FROM whole_pages JOIN parts USING (page_id)
    WHERE kind = 'listing' AND len(list_filter(shown, lambda tr: tr.code = '' OR len(tr.cells) < 5)) = 0
),
listed AS (
    SELECT page_key AS basin_code, tr.code AS station_id,
           row_number() OVER (PARTITION BY page_key ORDER BY min(tr_no)) - 1 AS row_pos,
           arg_max(tr.cells[2], tr_no) AS name, arg_max(tr.cells[5], tr_no) AS dispo
    FROM {_select_latest_pages("listings")}, {_unnest_with_ordinality("shown", "tr")}
    WHERE tr.cells[5] != 'non disponible' GROUP BY page_key, tr.code
),
sheet_texts AS (
    SELECT page_id, page_key, fetched_at,
           list_filter({_extract_tag_contents("regexp_extract(html, '(?s)<h3>Localisation</h3>.*')", "td")},
                       lambda cell: cell != '') AS cells,
           list_transform(list_filter(flatten(list_transform(
               {_extract_tag_contents("about", "p")}, lambda p: regexp_split_to_array(p, '(?s)<br>|<\w+[^>]*>.*?</\w+>'))),
               lambda text: text != ''), lambda text: {_decode_html_entities("text")}) AS texts
    FROM whole_pages JOIN parts USING (page_id) WHERE kind = 'sheet'
),
sheet_pages AS (
    SELECT page_id, page_key, fetched_at, {parse_number_sql("cells[1]")} AS x, {parse_number_sql("cells[2]")} AS y,
           nullif(replace(texts[3], ' : ', ''), '') AS river,
           {parse_number_sql("height")} AS altitude, {parse_number_sql("surface")} AS area
    FROM (SELECT *, {_strip_units("texts[-2]")} AS height, {_strip_units("texts[-1]")} AS surface FROM sheet_texts)
    WHERE len(cells) >= 2 AND len(texts) >= 3
),
sheets AS (SELECT page_key AS station_id, page_id, x, y, river, altitude, area FROM {_select_latest_pages("sheet_pages")}),
{lambert_to_degrees_cte("sheets")},
listed_entries AS (
    SELECT basin_code, row_pos, station_id, name, lon, lat, x, y, river, altitude, area, 'FR' AS country, dispo
    FROM listed LEFT JOIN sheets USING (station_id) LEFT JOIN degrees USING (x, y)
),
crawled_entries AS (
    SELECT * REPLACE (nullif(name, '') AS name, nullif(dispo, '') AS dispo)
    FROM listed_entries SEMI JOIN basins USING (basin_code)
),
grid_cells AS (
    SELECT page_id, page_key, list_transform(
        {_extract_tag_contents(_extract_tag_contents("third_div", "table") + "[1]", "tr")}[3:], lambda tr: {_extract_tag_contents("tr", "td")}) AS cells
    FROM whole_pages JOIN parts USING (page_id) WHERE kind = 'grid'
),
grids AS (
    FROM (
        SELECT page_id, page_key, list_transform(cells, lambda tr: struct_pack(
            obs_year := try_cast(regexp_extract(tr[2], '^\s*([1-9]\d\d\d)\s*$', 1) AS INT),
            inputs := list_transform(
                range(3, len(tr) - 1, 2), lambda i: regexp_extract_all(tr[i], '<input[^>]*>')[6]))) AS shown
        FROM grid_cells
    ) WHERE len(list_filter(shown, lambda tr:
        tr.obs_year IS NULL OR len(tr.inputs) > 12 OR list_count(tr.inputs) < len(tr.inputs))) = 0
),
grid_years AS (
    SELECT page_key AS station_id, (tr_no - 1)::INT AS row_pos, page_id, tr.obs_year,
           list_transform(list_transform(tr.inputs, lambda field: regexp_extract(field, ' value="([^"]*)"', 1)),
                          lambda text: {parse_number_sql("text")}) AS discharges
    FROM grids, {_unnest_with_ordinality("shown", "tr")}
),
grid_months AS (
    SELECT station_id, make_date(obs_year, discharge_no, 15) AS obs_date, discharge, page_id
    FROM grid_years, {_unnest_with_ordinality("discharges", "discharge")}
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY page_id, obs_year, discharge_no)
),
latest_grids AS (SELECT page_key AS station_id, max(page_id) AS page_id FROM grids GROUP BY ALL),
crawled_readings AS (
    SELECT station_id, obs_date, discharge FROM grid_months SEMI JOIN latest_grids USING (page_id)
),
judged_pages AS (
    SELECT *, page_id IN (
        SELECT page_id FROM searches UNION SELECT page_id FROM listings
        UNION SELECT page_id FROM sheet_pages UNION SELECT page_id FROM grids) AS is_readable
    FROM fetches
)"""

_CSV_RECORDS_EXPR = r"""list_filter(list_transform(
    regexp_extract_all(file_text, '(?:"[^"]*"?|[^"\n])*\n?'), lambda line: regexp_replace(line, '\r?\n$', '')),
    lambda line: line != '')[2:]"""
_DATA_LINES_EXPR = r"regexp_split_to_array(file_text, '\r?\n')[2:]"

FILES_CTES = rf"""
catalog_files AS (
    SELECT *, regexp_extract(file_path, '^META/BASSIN_([^/]+)\.csv$', 1) AS basin_code
    FROM archive_files WHERE basin_code != ''
),
series_files AS (
    SELECT *, regexp_extract(file_path, '^OUTPUT/([^/]+)\.csv$', 1) AS station_id
    FROM archive_files WHERE station_id != ''
),
file_records AS (
    SELECT file_path, basin_code, record_no - 1 AS row_pos,
           list_transform(regexp_extract_all(record || ';', '((?:"[^"]*"|[^;"])*);', 1), lambda field: nullif(
               if(field LIKE '"%', replace(field[2:-2], repeat('"', 2), '"'), field), '')) AS f,
           len(f) = 11 AND f[1] IS NOT NULL AND len(string_split(record, '"')) % 2 = 1 AS is_accepted
    FROM catalog_files, {_unnest_with_ordinality(_CSV_RECORDS_EXPR, "record")}
),
file_entries AS (
    SELECT basin_code, row_pos, f[1] AS station_id, f[2] AS name, {parse_number_sql("f[3]")} AS lon,
           {parse_number_sql("f[4]")} AS lat, {parse_number_sql("f[5]")} AS x, {parse_number_sql("f[6]")} AS y, f[7] AS river,
           {parse_number_sql("f[8]")} AS altitude, {parse_number_sql("f[9]")} AS area, f[10] AS country, f[11] AS dispo
    FROM file_records WHERE is_accepted
),
file_lines AS (
    SELECT file_path, station_id, line_no, string_split(line, ';') AS f,
           try_strptime(f[1], '%d/%m/%Y')::DATE AS obs_date, {parse_number_sql("f[2]")} AS discharge,
           len(f) = 2 AND regexp_full_match(f[1], '\d\d/\d\d/\d\d\d\d') AND obs_date IS NOT NULL AS is_accepted
    FROM series_files, {_unnest_with_ordinality(_DATA_LINES_EXPR, "line")} WHERE line != ''
),
file_readings AS (
    SELECT station_id, obs_date, discharge, file_path FROM file_lines WHERE is_accepted
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station_id, obs_date)
)"""
