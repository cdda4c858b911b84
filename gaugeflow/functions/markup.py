"""Helpers for HTML comments and entities in portal pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_markup_comments(html: Column) -> Column:
    """Blank out HTML comments that contain markup, so their contents are not parsed as part of the page."""
    cleaned_html = F.regexp_replace(
        html, r"<!--(?![^<>]*+(?<=--)>)(?s:.*?)(?:-->|\z)", "<!---->"
    )
    return F.when(html.contains("<!--"), cleaned_html).otherwise(html)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities using the Apache Commons Text decoder bundled with Spark."""
    normalized_text = F.replace(text, F.lit("&apos;"), F.lit("&#39;"))
    decoder = F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4")
    return F.coalesce(
        F.when(text.contains("&"), F.try_reflect(*decoder, normalized_text)), text
    )
