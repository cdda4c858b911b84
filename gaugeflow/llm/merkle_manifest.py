"""Merkle manifest for a dataset: a single root hash that commits to every row, plus an inclusion proof per row.

Each source has its own tree, whose leaves are its rows sorted by id. The roots of these trees, sorted by source, are
the leaves of a top-level tree. An internal node is the SHA-256 of its children's concatenated hex digests.
Leaves are numbered using range partitioning and each tree is built in layers of bounded-size subtrees, so even a very
large source is distributed across many tasks.

Proofs use an Octopus multiproof (Aumasson and Endignoux, "Improving Stateless Hash-Based Signatures", 2018).
Each partition of leaves makes one request for the sibling nodes it cannot compute from its own leaves, derives the
rest, and expands them into per-leaf proofs. A contiguous partition therefore fetches only a few nodes per level,
regardless of its size.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from gaugeflow.execution import write_with_metrics
from gaugeflow.llm.batches import lengths_to_offsets
from gaugeflow.llm.steps import passing_steps, with_running_total
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import lookup_join
from gaugeflow.schemas import INT, LONG, TEXT, record
from gaugeflow.sources.releases import Release, open_release, publishing

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Per-source trees are numbered from 0 in source order, so -1 is free for the top-level tree.
_TOP_TREE_ID = -1
_COORDINATE_SCHEMA = record(tree=LONG, level=INT, position=LONG)
_NODES_SCHEMA = StructType([*_COORDINATE_SCHEMA, *record(digest=TEXT)])
_REQUESTS_SCHEMA = StructType([*record(part=LONG), *_COORDINATE_SCHEMA])

# One proof step: the concatenated digests of the left siblings and of the right siblings.
_PROOF_STEP_SCHEMA = record(before=TEXT, after=TEXT)
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class TreeShape:
    """Tree fan-out and task size.

    Each node has up to `arity` children. A task builds subtrees `levels_per_task` levels deep, and generates proofs
    for as many leaves as one such subtree holds.
    """

    arity: int = 3
    levels_per_task: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.levels_per_task < 1:
            raise ValueError(f"{self} needs two children or more, and a level or more")

    @property
    def leaves_per_task(self) -> int:
        return self.arity**self.levels_per_task

    def widths(self, n_leaves: int) -> Iterator[int]:
        """Yield the node count of each level, from the leaves up to but excluding the root."""
        while n_leaves > 1:
            yield n_leaves
            n_leaves = -(-n_leaves // self.arity)

    def children(self, parent: int, width: int) -> range:
        return range(parent * self.arity, min((parent + 1) * self.arity, width))

    def missing_nodes(
        self, known: Collection[int], n_leaves: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (level, position) for the minimal set of nodes needed to compute the root from the `known` leaves."""
        for level, width in enumerate(self.widths(n_leaves)):
            parents = {position // self.arity for position in known}
            siblings = (
                child for parent in parents for child in self.children(parent, width)
            )
            yield from (
                (level, position) for position in siblings if position not in known
            )
            known = parents


def leaf_digest(fields: Iterable[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 digest of a row, encoding each field as `<byte length>:<value>`, or `-` if it is null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root iff the row is unmodified."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _hash_children(children: Iterable[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _iter_rows(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch)), to_arrow_schema(schema))


def _build_subtree_nodes(
    shape: TreeShape, base_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Given sorted nodes at `base_level`, yield their ancestors within each subtree, along with the tree size."""
    nodes = (
        node
        for batch in batches
        for node in _iter_rows(batch, ["tree", "tree_size", "subtree", "digest"])
    )
    for (tree, tree_size, subtree), subtree_nodes in groupby(
        nodes, itemgetter(0, 1, 2)
    ):
        digests, offset = [
            node[-1] for node in subtree_nodes
        ], subtree * shape.leaves_per_task
        for level, _ in islice(
            enumerate(shape.widths(tree_size), 1),
            base_level,
            base_level + shape.levels_per_task,
        ):
            digests = [
                _hash_children(digests[i : i + shape.arity])
                for i in range(0, len(digests), shape.arity)
            ]
            offset //= shape.arity
            yield from (
                (tree, level, position, digest, tree_size)
                for position, digest in enumerate(digests, offset)
            )


def _write_trees(
    release: Release,
    table_prefix: str,
    leaves: DataFrame,
    max_tree_size: int,
    shape: TreeShape,
) -> DataFrame:
    """Write the internal nodes of each tree and return the root digest per `tree`.

    `leaves` should already be materialized and have the columns (tree, tree_size, position, digest).
    """
    schema = StructType([*_NODES_SCHEMA, *record(tree_size=LONG)])
    layers = [leaves.withColumn("level", F.lit(0))]
    for base_level in count(0, shape.levels_per_task):
        if max_tree_size <= shape.arity**base_level:
            leftmost_nodes = union_all(*layers).where("position = 0")
            return leftmost_nodes.groupBy("tree").agg(
                F.max_by("digest", "level").alias("digest")
            )
        subtree_expr = f"position div {shape.leaves_per_task} AS subtree"
        base_nodes = (
            layers[-1].where(f"level = {base_level}").selectExpr("*", subtree_expr)
        )
        sorted_nodes = base_nodes.repartition("tree", "subtree").sortWithinPartitions(
            "tree", "position"
        )
        next_layer = sorted_nodes.mapInArrow(
            lambda batches: _to_record_batches(
                _build_subtree_nodes(shape, base_level, batches), schema
            ),
            schema,
        )
        layers.append(release.write(f"{table_prefix}_above_{base_level}", next_layer))


def _positions_by_tree(leaves: pa.Table) -> dict[tuple[int, int], dict[int, int]]:
    """Map each (tree, tree_size) to a lookup from leaf position to row index."""
    trees = {}
    for row_index, (tree, tree_size, position) in enumerate(
        _iter_rows(leaves, ["tree", "tree_size", "position"])
    ):
        trees.setdefault((tree, tree_size), {})[position] = row_index
    return trees


@dataclass(frozen=True)
class _Multiproof:
    """Two-phase proof generation for a partition of leaves: request the missing nodes, then expand them into proofs."""

    shape: TreeShape
    n_trees: int

    def request(self, leaves: pa.Table) -> pa.Table:
        trees = _positions_by_tree(leaves)
        partition_id = leaves["part"][0].as_py()
        trees[_TOP_TREE_ID, self.n_trees] = {tree for tree, _ in trees}
        missing = (
            (partition_id, tree, *node)
            for (tree, size), known in trees.items()
            for node in self.shape.missing_nodes(known, size)
        )
        return pa.Table.from_batches(
            _to_record_batches(missing, _REQUESTS_SCHEMA),
            to_arrow_schema(_REQUESTS_SCHEMA),
        )

    def expand(self, leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        fetched = dict(
            zip(
                _iter_rows(nodes, _COORDINATE_SCHEMA.names), nodes["digest"].to_pylist()
            )
        )
        digests, steps = leaves["leaf"].to_pylist(), []

        def compute_root_and_paths(
            tree: int, size: int, known: dict[int, str]
        ) -> tuple[str, dict[int, list[int]]]:
            """Return the root and each known leaf's path as indices into `steps`, which the leaves share."""
            paths = {position: [] for position in known}
            for level, width in enumerate(self.shape.widths(size)):
                parents = {}
                step_indices = {}
                leaves_per_node = self.shape.arity**level
                for parent in {position // self.shape.arity for position in known}:
                    children = self.shape.children(parent, width)
                    child_digests = [
                        known.get(child) or fetched[tree, level, child]
                        for child in children
                    ]
                    parents[parent] = _hash_children(child_digests)
                    step_indices.update(zip(children, count(len(steps))))
                    steps.extend(
                        ("".join(child_digests[:i]), "".join(child_digests[i + 1 :]))
                        for i in range(len(child_digests))
                    )
                for position, path in paths.items():
                    path.append(step_indices[position // leaves_per_node])
                known = parents
            return known[0], paths

        subroots, paths = {}, [[]] * len(digests)
        for (tree, size), row_indices in _positions_by_tree(leaves).items():
            subroots[tree], source_paths = compute_root_and_paths(
                tree,
                size,
                {position: digests[i] for position, i in row_indices.items()},
            )
            for position, i in row_indices.items():
                paths[i] = source_paths[position]
        tree_ids, (_, top_paths) = leaves["tree"].to_pylist(), compute_root_and_paths(
            _TOP_TREE_ID, self.n_trees, subroots
        )
        paths = [path + top_paths[tree] for path, tree in zip(paths, tree_ids)]
        flat_steps = pa.array(steps, to_arrow_type(_PROOF_STEP_SCHEMA)).take(
            pa.array(paths, pa.list_(pa.int32())).flatten()
        )
        proofs = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, paths))), flat_steps
        )
        return leaves.append_column(
            "subroot", pa.array(map(subroots.get, tree_ids))
        ).append_column("proof", proofs)


@dataclass(frozen=True)
class Manifest:
    """A published manifest. `leaves` contains `doc_id`, `source`, `leaf`, `note` and each leaf's tree coordinates."""

    release: Release

    @property
    def root(self) -> str | None:
        return self.release.notes["root"]

    @property
    def leaves(self) -> DataFrame:
        return self.release.read("leaves")

    @property
    def nodes(self) -> DataFrame:
        """The digest of every node, keyed by (tree, level, position)."""
        node_tables = (
            self.release.read(name) for name in self.release.schemas if name != "leaves"
        )
        leaf_nodes = self.leaves.withColumns(
            {"level": F.lit(0), "digest": F.col("leaf")}
        )
        return union_all(
            *(
                table.select(*_NODES_SCHEMA.names)
                for table in (leaf_nodes, *node_tables)
            )
        )

    def fetched_nodes(self, leaves: DataFrame) -> DataFrame:
        """Return the multiproof for each partition (`part`) of `leaves`: the nodes it cannot compute locally."""
        multiproof = self._multiproof
        partitions = (
            self._in_parts(leaves)
            .select("part", "tree", "tree_size", "position")
            .groupBy("part")
        )
        requests = partitions.applyInArrow(
            lambda partition: multiproof.request(partition), _REQUESTS_SCHEMA
        )
        return requests.join(self.nodes, _COORDINATE_SCHEMA.names)

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add `subroot`, `root` and `proof` to the given leaves (all by default), which must be distinct.

        A proof has one step per level from leaf to root and can be verified with `folded_root`. Columns that are not
        in the manifest's leaves table are dropped.
        """
        multiproof = self._multiproof
        leaves = (self.leaves if leaves is None else leaves).select(
            *self.leaves.columns
        )
        partitioned = self._in_parts(leaves)
        schema = StructType(
            [
                *partitioned.schema,
                *record(subroot=TEXT, proof=ArrayType(_PROOF_STEP_SCHEMA)),
            ]
        )
        cogrouped = partitioned.groupBy("part").cogroup(
            self.fetched_nodes(leaves).groupBy("part")
        )
        proofs = cogrouped.applyInArrow(
            lambda partition, nodes: multiproof.expand(partition, nodes), schema
        )
        return proofs.drop("part").withColumn("root", F.lit(self.root).cast("string"))

    @property
    def _multiproof(self) -> _Multiproof:
        return _Multiproof(
            TreeShape(**self.release.notes["shape"]), self.release.notes["n_trees"]
        )

    def _in_parts(self, leaves: DataFrame) -> DataFrame:
        return leaves.withColumn(
            "part", F.expr(f"ordinal div {self._multiproof.shape.leaves_per_task}")
        )


def _assign_tree_positions(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int, int]:
    """Assign a global `ordinal`, a tree and a position to each of the materialized `rows`.

    Returns the leaves, the number of trees and the size of the largest tree.
    """

    def with_row_index(
        df: DataFrame, order_by: list[str], output_col: str
    ) -> DataFrame:
        return with_running_total(
            df.withColumn("one", F.lit(1)), [], order_by, "one", output_col
        )

    indexed = materialize(
        with_row_index(rows, ["source", "doc_id", "leaf", "copy"], "ordinal")
    )
    sources = indexed.groupBy("source").agg(
        F.min("ordinal").alias("first"), F.count("*").alias("tree_size")
    )
    sources, n_trees, max_tree_size = write_with_metrics(
        materialize, sources, "count(*)", "coalesce(max(tree_size), 0)"
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    trees = with_row_index(sources, ["first"], "tree").select(
        join_key, "tree", "first", "tree_size"
    )
    joined = lookup_join(
        indexed.select("*", join_key),
        trees,
        ["key"],
        at_most=n_trees,
        salt_by=["ordinal"],
    )
    position_exprs = ["ordinal", "tree", "tree_size", "ordinal - first AS position"]
    return (
        joined.selectExpr("doc_id", "source", "leaf", "note", *position_exprs),
        n_trees,
        max_tree_size,
    )


def open_manifest(spark: SparkSession, path: str) -> Manifest:
    return Manifest(open_release(spark, path))


def publish_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = LEAF_FIELDS,
    note: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build and publish a manifest over the `fields` of every row. Text is scanned once and only digests are shuffled.

    `note` is an optional value to store with each leaf. Null and empty fields hash differently, and text is never
    truncated. Null sources form their own tree and sort first, as do null doc_ids. Ties on doc_id are broken by
    digest, and each duplicate row gets its own leaf. In a tree with a single leaf or subroot, that node is the root.
    Other columns are ignored. For empty input the root is None and there are no proofs.
    """
    spark = documents.sparkSession
    hashed_rows = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        leaf_digest(fields).alias("leaf"),
        (F.lit(None).cast("string") if note is None else note).alias("note"),
        # Tiebreaker that lets range partitioning split a run of duplicate rows.
        F.monotonically_increasing_id().alias("copy"),
    )
    with passing_steps(spark) as materialize, publishing(spark, path) as release:
        positioned, n_trees, max_tree_size = _assign_tree_positions(
            materialize(hashed_rows), materialize
        )
        leaves = release.write("leaves", positioned)
        leaf_nodes = leaves.selectExpr(
            "tree", "tree_size", "position", "leaf AS digest"
        )
        subroots = _write_trees(
            release, "nodes", leaf_nodes, max_tree_size, shape
        ).selectExpr(
            f"{_TOP_TREE_ID}L AS tree",
            f"{n_trees}L AS tree_size",
            "0 AS level",
            "tree AS position",
            "digest",
        )
        root_row = _write_trees(
            release, "top_nodes", release.write("subroots", subroots), n_trees, shape
        ).first()
        release.notes.update(
            root=root_row and root_row.digest,
            n_trees=n_trees,
            shape=asdict(shape),
            fields=list(fields),
        )
    return Manifest(release)
