"""Column functions for normalizing station and river names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import LABEL_WIDTH

# Separators between the river and the locality in a station name, in order of precedence.
_PLACE_MARKERS = (" à ", " au ")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip_label_separator(text: Column) -> Column:
    """Remove the ` : ` that separates a label from its value on a station sheet."""
    return F.replace(text, F.lit(" : "))


def extract_locality(name: Column) -> Column:
    """The place in a name like `La Sarthe au Mans`, or the whole name if no river comes before it."""
    candidates = []
    for marker in _PLACE_MARKERS:
        marker_pos = F.instr(name, marker)
        candidates.append(
            F.when(marker_pos > 1, F.substr(name, marker_pos + len(marker)))
        )
    return F.coalesce(*candidates, name)


def capitalize_words(text: Column) -> Column:
    """Collapse whitespace and convert each word to title case. Hyphens are not word boundaries."""
    return F.initcap(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Return the `translate` arguments that map characters to the ASCII base of their NFD decomposition."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x3000))
    }
    ascii_bases = {char: base for char, base in base_chars.items() if base.isascii()}
    return "".join(ascii_bases), "".join(ascii_bases.values())


def fold_ascii(text: Column) -> Column:
    """Strip accents and remove any remaining non-ASCII characters, such as `œ`."""
    return F.regexp_replace(
        F.translate(text, *_build_ascii_translation()), r"[^\x00-\x7F]+", ""
    )


def to_fixed_width(text: Column, width: int = LABEL_WIDTH) -> Column:
    """Truncate text to fit a fixed-width character variable in the dataset."""
    return F.substring(text, 1, width)


def dataset_label(text: Column) -> Column:
    """Format a raw name as a dataset label: title-cased, ASCII-only and truncated."""
    return to_fixed_width(F.translate(fold_ascii(capitalize_words(text)), "_", " "))
