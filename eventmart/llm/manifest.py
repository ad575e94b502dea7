"""A Merkle manifest of a dataset: one digest that commits to every row, and proofs for single rows.

The rows of a group (a language, say) are the leaves of a tree in the order of their key.  Every run of
:data:`FAN_OUT` nodes is hashed into one node of the next level until a single node is left, and the groups'
roots are hashed into the dataset's root in the same way.  A row's proof is the digests of its siblings on
the way up: whoever holds the root can check a copy of the row without the other rows.

Proofs are made for many rows at once.  Each partition of neighbouring leaves works out which nodes it can't
derive from its own leaves, fetches each of them once, hashes the nodes that its leaves share once, and puts
the single proofs together from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.keys import assign_dense_keys
from eventmart.runtime import reliable_checkpoint, sized_broadcast

FAN_OUT = 8
CLIMB = 4  # levels that one task derives: a partition has up to 8**4 leaves
PARTITION = FAN_OUT**CLIMB

_NODE = "tree long, level int, pos long, digest string, size long"
_ROOTS = 0  # the tree whose leaves are the roots of all others


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values as hex text; each value is preceded by its length in bytes, and null is ``-``."""
    said = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in said]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _run(pos: int, size: int) -> range:
    """Positions of the run that a node belongs to, in a level of ``size`` nodes."""
    first = pos - pos % FAN_OUT
    return range(first, min(first + FAN_OUT, size))


def _interiors(leaves: DataFrame) -> DataFrame:
    """All nodes above the leaves (``tree``, ``pos``, ``digest``, ``size``: leaves of the tree)."""

    def climb(group: pa.Table) -> pa.Table:
        tree, level, size = (group[c][0].as_py() for c in ("tree", "level", "size"))
        nodes = dict(zip(group["pos"].to_pylist(), group["digest"].to_pylist(), strict=True))
        made = []
        for _ in range(CLIMB):
            if size == 1:
                break
            nodes = {p // FAN_OUT: _hash("".join(nodes[q] for q in _run(p, size))) for p in nodes if p % FAN_OUT == 0}
            level, size = level + 1, -(-size // FAN_OUT)
            made += [(tree, level, p, digest, size) for p, digest in nodes.items()]
        return pa.table(dict(zip(("tree", "level", "pos", "digest", "size"), zip(*made, strict=True), strict=True)), schema=schema)

    schema = pa.schema([("tree", "int64"), ("level", "int32"), ("pos", "int64"), ("digest", "string"), ("size", "int64")])
    current, level, levels = leaves.withColumn("level", F.lit(0)), 0, []
    while True:
        current = current.where("size > 1").withColumn("part", F.floor(F.col("pos") / PARTITION))
        made = reliable_checkpoint(current.groupBy("tree", "part").applyInArrow(climb, _NODE))
        level += CLIMB
        levels.append(made)
        current = made.where(F.col("level") == level)
        if current.where("size > 1").isEmpty():
            break
    nodes = levels[0]
    for made in levels[1:]:
        nodes = nodes.union(made)
    return nodes


class Manifest:
    """The tree over ``rows``: ``key``, ``group``, ``leaf`` (a digest) and any further columns, which stay.

    Leaves of a group ascend by ``key``, null first; rows with equal keys are ordered by ``leaf``, and repeated rows
    are leaves of their own.  Groups ascend by name, null first.  A table without rows has no root.
    """

    def __init__(self, rows: DataFrame, key: str = "doc_id", group: str = "lang"):
        order = [F.col(c).asc_nulls_first() for c in (group, key, "leaf")]
        ranked = assign_dense_keys(reliable_checkpoint(rows), order, "rank", 0)
        groups = ranked.groupBy(group).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
        groups = reliable_checkpoint(assign_dense_keys(groups, order[:1], "tree", 0))
        named = sized_broadcast(groups.withColumnRenamed(group, "_group"))
        placed = ranked.join(named, F.col(group).eqNullSafe(F.col("_group"))).withColumn("pos", F.col("rank") - F.col("first"))
        self.leaves = placed.drop("rank", "first", "_group")
        self.trees = groups.count()
        leaves = self.leaves.select("tree", "pos", F.col("leaf").alias("digest"), "size")
        inner = _interiors(leaves)
        tops = inner.where("size = 1").union(leaves.where("size = 1").select("tree", F.lit(0), "pos", "digest", "size"))
        roots = tops.select(F.lit(_ROOTS).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), "digest", F.lit(self.trees).cast("long").alias("size"))
        roots = reliable_checkpoint(roots)
        ground = leaves.union(roots).select("tree", F.lit(0).alias("level"), "pos", "digest")
        self.nodes = inner.union(_interiors(roots)).select("tree", "level", "pos", "digest").union(ground)

    def prove(self, claims: DataFrame | None = None, shown: str = "leaf", siblings: bool = False) -> DataFrame:
        """Proofs of ``claims``, rows of :attr:`leaves` (all unless given), and the root that each leads to.

        Adds ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings from the leaf to the root, each run from
        left to right), ``folded_root`` (the root that follows from the digest ``shown`` in place of the leaf and the
        proof) and ``verified`` (it is the true root).  With ``siblings``, ``proof`` holds the siblings themselves.
        """
        claims = (self.leaves if claims is None else claims).withColumn("part", F.floor(F.col("pos") / PARTITION))
        trees, kept = self.trees, [f for f in claims.schema if f.name not in ("tree", "pos", "size", "part")]

        def missing(group: pa.Table) -> pa.Table:
            tree, part, size = (group[c][0].as_py() for c in ("tree", "part", "size"))
            found = [(tree, part, *node) for node in _missing(tree, group["pos"].to_pylist(), size, trees)]
            return pa.table(dict(zip(wanted_as.names, zip(*found, strict=True) if found else [()] * 5, strict=True)), schema=wanted_as)

        def expand(ours: pa.Table, fetched: pa.Table) -> pa.Table:
            tree, size = ours["tree"][0].as_py(), ours["size"][0].as_py()
            known = {(t, k, p): d for t, k, p, d in zip(*(fetched[c].to_pylist() for c in ("of", "level", "pos", "digest")), strict=True)}
            rows = _expand(tree, ours["pos"].to_pylist(), ours["leaf"].to_pylist(), ours[shown].to_pylist(), size, trees, known, siblings)
            columns = list(zip(*rows, strict=True))
            return pa.Table.from_arrays([*[ours[f.name].combine_chunks() for f in kept], *[pa.array(c) for c in columns]], names=names)

        wanted_as = pa.schema([("tree", "int64"), ("part", "int64"), ("of", "int64"), ("level", "int32"), ("pos", "int64")])
        wanted = claims.select("tree", "part", "pos", "size").groupBy("tree", "part")
        wanted = wanted.applyInArrow(missing, "tree long, part long, of long, level int, pos long")
        nodes = self.nodes.withColumnRenamed("tree", "of")
        fetched = wanted.join(nodes, ["of", "level", "pos"])
        added = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean" + (", proof array<string>" if siblings else "")
        schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], added])
        names = [f.name for f in kept] + [c.split()[0] for c in added.split(", ")]
        return claims.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(expand, schema)


def _missing(tree: int, places: list[int], size: int, trees: int) -> Iterator[tuple[int, int, int]]:
    """The fewest nodes (tree, level, position) that turn these leaves into the root of all trees."""
    for of, known, width in ((tree, set(places), size), (_ROOTS, {tree - 1}, trees)):
        level = 0
        while width > 1:
            runs = {p // FAN_OUT for p in known}
            yield from ((of, level, q) for r in runs for q in _run(r * FAN_OUT, width) if q not in known)
            known, width, level = runs, -(-width // FAN_OUT), level + 1


def _expand(tree: int, places: list[int], leaves: list[str], shown: list[str], size: int, trees: int, known: dict, siblings: bool) -> Iterator[tuple]:
    """The columns that :meth:`Manifest.prove` adds, for each leaf."""
    known.update({(tree, 0, p): leaf for p, leaf in zip(places, leaves, strict=True)})
    levels = []  # (tree, level, size) from the leaves to the root
    for of, mine, width in ((tree, set(places), size), (_ROOTS, {tree - 1}, trees)):
        level = 0
        while width > 1:
            levels.append((of, level, width))
            mine = {p // FAN_OUT for p in mine}
            for r in mine:
                known[of, level + 1, r] = _hash("".join(known[of, level, q] for q in _run(r * FAN_OUT, width)))
            width, level = -(-width // FAN_OUT), level + 1
        if of == tree:
            known[_ROOTS, 0, tree - 1] = subroot = known[of, level, 0]
        root = known[of, level, 0]

    above: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def path(at: int, pos: int) -> list[tuple[str, str]]:
        """Siblings to the left and right of a node and of all nodes above it."""
        if at == len(levels):
            return []
        if (at, pos) not in above:
            of, level, width = levels[at]
            run = _run(pos, width)
            left, right = ("".join(known[of, level, q] for q in side) for side in (range(run.start, pos), range(pos + 1, run.stop)))
            parent = tree - 1 if of == tree and at + 1 < len(levels) and levels[at + 1][0] == _ROOTS else pos // FAN_OUT
            above[at, pos] = [(left, right), *path(at + 1, parent)]
        return above[at, pos]

    start = tree - 1 if levels and levels[0][0] == _ROOTS else None
    for pos, leaf, copy in zip(places, leaves, shown, strict=True):
        proof = path(0, pos if start is None else start)
        folded = root
        if copy != leaf:
            folded = copy
            for left, right in proof:
                folded = _hash(left + folded + right)
        text = "".join(left + right for left, right in proof)
        row = subroot, root, _hash(text), folded, folded == root
        yield (*row, [text[i : i + 64] for i in range(0, len(text), 64)]) if siblings else row


def document_digest(text: str = "text") -> Column:
    """The leaf of a row of documents whose text stands in the column ``text``."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))


def verify_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Check a second text of each document, in the column ``copy``, against the manifest of the documents.

    One row per row of ``docs``: ``doc_id``, ``leaf``, the group's ``subroot`` and the ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``, as in :meth:`Manifest.prove`.
    """
    rows = docs.select("doc_id", "lang", document_digest().alias("leaf"), document_digest(copy).alias("shown"))
    return Manifest(rows).prove(shown="shown").drop("lang", "shown")
