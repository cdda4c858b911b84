"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest(*levels[-1][start : start + arity])
                for start in range(0, len(levels[-1]), arity)
            ]
        )
    return levels


def reference_verified_copies(
    rows: list[tuple], copied_texts: list[str | None], arity: int = 3
) -> list[tuple]:
    """Compute the expected output of `verify_copies` for rows of (doc_id, source, lang, n_chars, text)."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    copied_text_by_row = dict(zip(rows, copied_texts))
    source_groups = [
        [(row, copied_text_by_row[row]) for row in sorted_rows if row[1] == source]
        for source in sources
    ]
    trees = [
        build_tree_levels([hash_leaf(row) for row, _ in group], arity)
        for group in source_groups
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees], arity)
    results = []
    for source_index, (group, tree) in enumerate(zip(source_groups, trees)):
        for leaf_index, (row, copied_text) in enumerate(group):
            node = hash_leaf((*row[:-1], copied_text))
            siblings = []
            for levels, position in ((tree, leaf_index), (top_tree, source_index)):
                for level in levels[:-1]:
                    start = position - position % arity
                    left = level[start:position]
                    right = level[position + 1 : start + arity]
                    node = digest(*left, node, *right)
                    position = position // arity
                    siblings += left + right
            results.append(
                (
                    row[0],
                    hash_leaf(row),
                    tree[-1][0],
                    top_tree[-1][0],
                    digest(*siblings),
                    node,
                    node == top_tree[-1][0],
                )
            )
    return results
