"""Tests for portal page parsing. All pages, including the malformed ones, are synthetic."""

from datetime import date

import pytest

from gaugeflow.operators import crawl, pages
from gaugeflow.schemas import PORTAL_PAGES_SCHEMA
from tests.builders import (
    document,
    grid_html,
    listing_html,
    page,
    search_html,
    sheet_html,
    table,
    collect_sorted,
)


def parse(spark, rows, *kinds):
    return pages.parse_pages(table(spark, PORTAL_PAGES_SCHEMA, rows), *kinds)


def test_unparseable_pages_get_first_matching_failure_reason(spark):
    cases = [
        (page("grid", None, None), "empty"),
        (page("grid", "S", ""), "empty"),
        (page("map", None, grid_html()[:-3]), "cut"),
        (page("map", "S", grid_html()), "bad_key"),
        (page("sheet", None, sheet_html()), "bad_key"),
        (
            page(
                "search",
                None,
                document('<select name="other"><option value="A">a</option></select>'),
            ),
            "layout",
        ),
        (
            page(
                "listing", "A", document("<form><table></table></form><table></table>")
            ),
            "layout",
        ),
        (page("listing", "A", listing_html("S", "")), "layout"),
        (page("listing", "A", listing_html("S").replace("<td></td>", "", 1)), "layout"),
        (page("sheet", "S", sheet_html(y="")), "layout"),
        (page("sheet", "S", sheet_html().replace("Localisation", "Carte")), "layout"),
        (page("grid", "S", document("<div></div><div></div><div></div>")), "layout"),
        (page("grid", "S", document("<div></div><div></div>")), "layout"),
        (
            page(
                "grid",
                "S",
                document("<div></div><div></div><div><div></div></div><table></table>"),
            ),
            "layout",
        ),
        (page("grid", "S", grid_html((999, [1]))), "layout"),
        (page("grid", "S", grid_html((1990, [1] * 13))), "layout"),
        (
            page(
                "grid",
                "S",
                grid_html((1990, [1])).replace(
                    '<input type="hidden" value="0">', "", 1
                ),
            ),
            "layout",
        ),
        (page("search", None, search_html()), None),
        (page("listing", "A", listing_html()), None),
        (page("sheet", "S", sheet_html(x="-", area="?")), None),
        (page("grid", "S", grid_html()), None),
        (
            page(
                "grid",
                "S",
                document(
                    "<div></div><div></div><div><div></div><div><table></table></div></div>"
                ),
            ),
            None,
        ),
        (page("grid", "S", grid_html((1990, []))), None),
    ]
    parsed = parse(spark, [fetch for fetch, _ in cases])
    assert collect_sorted(parsed, "page_id", "reason") == [
        (fetch["page_id"], reason) for fetch, reason in cases
    ]


def test_basin_keeps_latest_label_even_when_no_longer_listed(spark):
    extra_options = '<option data-value="X" title="a > b" value="A"> <i>last</i> &amp;</option><option>no</option>'
    old_html = search_html(A="old", B="gone")
    new_html = search_html(A="first").replace("</select>", f"{extra_options}</select>")
    parsed = parse(
        spark,
        [page("search", None, old_html, 1), page("search", None, new_html, 2)],
        "search",
    )
    assert collect_sorted(pages.extract_basins(parsed)) == [
        ("A", " <i>last</i> &amp;", 2),
        ("B", "gone", 1),
    ]


def test_duplicate_station_keeps_first_position_and_last_text(spark):
    html = listing_html(
        ("S2", "dropped", "non disponible"),
        ("S1", "early", "disponible"),
        ("S2", "", "Non disponible"),
        ("S1", " <i>late</i>", "depuis 2004"),
        ("S1", "dropped", "non disponible"),
    )
    fetches = [
        page("listing", "A", listing_html("S0")),
        page("listing", "A", html),
        page("listing", "A", "<html>"),
    ]
    assert collect_sorted(
        pages.extract_station_list(parse(spark, fetches * 2, "listing"))
    ) == [
        ("A", "S1", 0, " <i>late</i>", "depuis 2004"),
        ("A", "S2", 1, "", "Non disponible"),
    ]


def test_sheet_fields_are_decoded_and_not_filled_from_older_pages(spark):
    nested_paragraphs = "<div><p>deep</p></div><ul><li><p>listed</p></li></ul>"
    nested_html = sheet_html().replace(
        "<p><b>Code", f"{nested_paragraphs}<p><b><b>x</b>Code"
    )
    fetches = [
        page("sheet", "S1", sheet_html()),
        page(
            "sheet",
            "S1",
            sheet_html(
                "&#54;1",
                "n/a",
                "L&#039;&Eacute;a&apos;u &amp;lt; : \n",
                "m",
                "2.5 km&sup2;",
            ),
        ),
        page("sheet", "S2", sheet_html(river="", area="1&nbsp;250 km²")),
        page("sheet", "S3", nested_html),
    ]
    assert collect_sorted(
        pages.extract_station_sheets(parse(spark, fetches, "sheet")).drop("page_id")
    ) == [
        ("S1", 61, None, "L'Éa'u &lt;\n", None, 2.5),
        ("S2", 600000, 2200000, None, 210, None),
        ("S3", 600000, 2200000, "Le Ru", 210, 1250),
    ]


@pytest.mark.parametrize("depth", [17, 200, 5000])
def test_deep_nesting_and_html_comments_do_not_affect_parsing(spark, depth):
    def make_nested_tags(tag: str) -> str:
        return f"<{tag}>7" * depth + f"</{tag}>" * depth

    html_by_kind = {
        "listing": listing_html("S1", "S2"),
        "sheet": sheet_html(),
        "grid": grid_html((1990, [1, 2])),
    }
    edits = [
        ("", ""),
        ("<div></div>", make_nested_tags("div")),
        ("<form>", f"{make_nested_tags('div')}<form>"),
        ("km²</p>", f"km²{make_nested_tags('b')}</p>"),
        ("<p><b>Code", "<ul><li>unclosed<li>items</ul><p><b>Code"),
        ('id="content">', 'id="content"><!-- <div> --><!-- plain -->'),
        ("</tr>", "</tr><!-- <tr><td>old</td></tr>\n</table></div> -->"),
    ]
    parsed = parse(
        spark,
        [
            page(kind, "K", html.replace(*edit))
            for kind, html in html_by_kind.items()
            for edit in edits
        ],
    )
    assert (
        collect_sorted(
            parsed.groupBy("reason", *html_by_kind).count(), "reason", "count"
        )
        == [(None, len(edits))] * 3
    )


def test_later_grid_row_overwrites_only_months_it_contains(spark):
    html = grid_html((1990, [1, 2, "-3.5"]), (1989, ["1,5"]), (1990, [7, "-"]))
    parsed = parse(spark, [page("grid", "S", html)], "grid")
    assert collect_sorted(
        pages.unpivot_months(pages.get_latest_pages(parsed, "grid")),
        "obs_date",
        "discharge",
    ) == [
        (date(1989, 1, 15), None),
        (date(1990, 1, 15), 7),
        (date(1990, 2, 15), None),
        (date(1990, 3, 15), -3.5),
    ]


def test_multi_megabyte_page_is_fully_parsed(spark):
    html = grid_html(*((year, [year] * 12) for year in range(1000, 3000)))
    grids = pages.extract_discharge_grids(
        parse(spark, [page("grid", "S", html)], "grid")
    )
    assert len(html) > 4_000_000
    assert collect_sorted(grids, "obs_year", "discharges") == [
        (year, [year] * 12) for year in range(1000, 3000)
    ]


def test_reverting_to_earlier_values_creates_new_sheet_version(strained):
    areas = ["1 km²"] * 12 + ["2 km²", " 2km&sup2;", "1 km²"] + ["?"] * 5
    fetches = [
        page("sheet", "S", sheet_html(area=area), hour=hour)
        for hour, area in enumerate(areas)
    ]
    history = crawl.station_sheet_history(
        parse(strained, fetches + fetches[:3], "sheet")
    )
    assert collect_sorted(history, "version_no", "n_fetches", "area") == [
        (1, 12, 1),
        (2, 2, 2),
        (3, 1, 1),
        (4, 5, None),
    ]
