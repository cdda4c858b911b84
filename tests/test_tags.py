"""Compare the vectorized tag scanner with per-page reference parsers on synthetic, mostly malformed markup."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.functions.tags import TagIndex

TOKENS = [
    "<p>",
    "<p>",
    "</p>",
    "<p/>",
    "<b>",
    "</b>",
    '<i title="<p> >">',
    "</i>",
    "<br>",
    "<!-- c -->",
    "é",
    "< ",
]
DIVS = ["<div>", "<div>", "</div>", '<div class="c" id="content">', "<td>", "<divide>"]


def pages_strategy(tokens: list[str]) -> st.SearchStrategy:
    return st.lists(
        st.none() | st.lists(st.sampled_from(tokens), max_size=30).map("".join),
        max_size=5,
    )


def paragraph_texts(markup: str) -> list[str]:
    texts = []
    in_paragraph = False
    skipped_tag = ""
    depth = 0
    for token in re.findall(r'</?[a-z](?:[^>"]|"[^"]*")*>|<[^<>]*>|[^<]+', markup):
        tag_name = "".join(re.findall(r"\A</?([a-z]+)", token))
        depth_delta = (
            0
            if tag_name in ("", "br") or token.endswith("/>")
            else -1 if token.startswith("</") else 1
        )
        if tag_name == "p" and (in_paragraph or not depth):
            in_paragraph, depth = depth_delta > 0, 0
        elif depth:
            depth += depth_delta * (tag_name == skipped_tag)
        elif depth_delta > 0:
            skipped_tag, depth = tag_name, 1
        elif in_paragraph and not token.startswith("<"):
            texts.append(token)
    return texts


def count_cells_in_second_child(markup: str) -> int | None:
    depth, n_children, n_cells = 0, 0, 0
    for token in re.findall(r"</?div\b|<td", markup.partition('id="content">')[2]):
        n_children += token == "<div" and depth == 0
        depth += {"<div": 1, "</div": -1}.get(token, 0)
        if depth < 0:
            break
        n_cells += token == "<td" and depth > 0 and n_children == 2
    return n_cells if n_children >= 2 else None


@settings(max_examples=600, deadline=None, database=None)
@given(pages_strategy(TOKENS))
def test_paragraph_texts_match_reference_parser(pages):
    tags = TagIndex(pa.array(["<p>other batch", *pages], pa.string())[1:])
    texts, page_indices = tags.paragraph_texts(tags.pages)
    expected = [
        (page_index, text)
        for page_index, markup in enumerate(pages)
        for text in paragraph_texts(markup or "")
    ]
    assert list(zip(page_indices.tolist(), texts.to_pylist())) == expected


@settings(max_examples=600, deadline=None, database=None)
@given(pages_strategy(DIVS))
def test_child_div_lookup_is_unaffected_by_nesting_in_other_pages(pages):
    tags = TagIndex(pa.array(pages, pa.string()))
    child = tags.div_by_id("content", 1)
    cell_counts = [
        int(count) if is_found else None
        for count, is_found in zip(tags.items(child, "td").counts, child.found)
    ]
    assert cell_counts == [
        count_cells_in_second_child(markup or "") for markup in pages
    ]
