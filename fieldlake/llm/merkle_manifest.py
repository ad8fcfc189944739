"""A manifest that proves which documents a dataset held, and in what state.

Each document is a leaf of its language's hash tree, and the trees' roots are leaves of
one more tree. Parents are hashed in blocks of many levels. A leaf's proof, the
siblings on its way to the root, comes from pointer jumping: every node begins with
its own sibling; then it takes over what its ancestor at the end of its segment holds,
so that each join doubles the distance covered.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldlake.session import new_run_dir

# Levels that are hashed at once, over at most 2**LEVELS nodes.
LEVELS = 10

_NODES = pa.schema([
    ("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("index", pa.int64()),
    ("digest", pa.binary()), ("segment", pa.binary()), ("open", pa.bool_()),
])


def leaf_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the columns: each a byte count, ``:`` and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class _Tree(NamedTuple):
    """Leaves with ``tree, index, size`` and their ``proof``; and each tree's ``root``."""

    leaves: DataFrame
    roots: DataFrame


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _numbered(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """``leaves`` with their ``index`` in their tree and its ``size``.

    Leaves are put in order over all tasks; then only each task's counts are summed.
    """
    keys = ["tree", *order, "digest"]
    ordered = _stored(
        leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()),
        path,
    ).withColumn("task", F.shiftright("at", 33))
    # A window over counts: no tree has more of them than there are tasks.
    own, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("tree", "task")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("leaves"))
        .select("tree", "task", "first", F.coalesce(F.sum("leaves").over(earlier), F.lit(0)).alias("offset"), F.sum("leaves").over(own).alias("size"))
    )
    return ordered.join(offsets, ["tree", "task"]).withColumn("index", F.col("at") - F.col("first") + F.col("offset")).drop("at", "task", "first", "offset")


def _hashed(block: pa.Table, levels: int) -> pa.Table:
    """The nodes of a block with their siblings, and those above them.

    The topmost one is left open if its tree goes on.
    """
    tree, size, level = (block[c][0].as_py() for c in ("tree", "size", "level"))
    block = block.sort_by("index")
    first, nodes = block["index"][0].as_py(), block["digest"].to_pylist()
    found: dict[str, list] = {name: [] for name in _NODES.names}

    def tell(segments: list[bytes], is_open: bool) -> None:
        n = len(nodes)
        for name, values in zip(_NODES.names, ([tree] * n, [size] * n, [level] * n, range(first, first + n), nodes, segments, [is_open] * n), strict=True):
            found[name].extend(values)

    for _ in range(levels):
        if (size - 1) >> level == 0:
            break
        tell([nodes[i ^ 1] if i ^ 1 < len(nodes) else b"" for i in range(len(nodes))], False)
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        nodes = [hashlib.sha256("".join(x.hex() for x in pair).encode()).digest() for pair in pairs]
        first, level = first >> 1, level + 1
    tell([b""] * len(nodes), (size - 1) >> level > 0)
    return pa.table(found, _NODES)


def _doubled(segments: DataFrame, step: int, levels: int) -> DataFrame:
    """Segments of ``step`` levels, each lengthened by that of the ancestor where it ends.

    A high ancestor stands once for each block of descendants, so that no key
    brings more than a block together.
    """
    shift = min(step, levels)
    below = F.shiftleft(F.col("index"), step - shift)
    last = F.least(F.shiftleft(F.col("index") + 1, step - shift) - 1, F.expr(f"shiftright(size - 1, level - {step} + {shift})"))
    ancestors = segments.where(F.col("level") % (2 * step) == step).select(
        "tree", (F.col("level") - step).alias("level"), F.explode(F.sequence(below, last)).alias("block"), F.col("segment").alias("rest")
    )
    return (
        segments.where(F.col("level") % (2 * step) == 0)
        .withColumn("block", F.shiftright("index", shift))
        .join(ancestors, ["tree", "level", "block"], "left")
        .withColumn("segment", F.concat("segment", F.coalesce("rest", F.lit(b""))))
        .drop("block", "rest")
    )


def _tree(leaves: DataFrame, order: list[str], path: str, levels: int) -> _Tree:
    """Trees over ``leaves`` (``tree``, ``digest`` in binary and others), each in the given order."""
    numbered = _stored(_numbered(leaves, order, f"{path}/ordered"), f"{path}/leaves")
    largest = numbered.agg(F.max("size")).first()[0] or 0
    height = max(0, largest - 1).bit_length()
    level = numbered.select("tree", "size", F.lit(0).alias("level"), "index", "digest")
    parts = []
    for bottom in range(0, max(1, height), levels):
        blocks = level.groupBy("tree", F.shiftright("index", levels))
        part = _stored(blocks.applyInArrow(lambda block: _hashed(block, levels), _ddl(_NODES)), f"{path}/nodes-{bottom}")
        parts.append(part.where("not open"))
        level = part.where("open").select(level.columns)
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    roots = nodes.where("shiftright(size - 1, level) = 0").select("tree", F.col("digest").alias("root"))
    segments, step = nodes.select("tree", "size", "level", "index", "segment"), 1
    while step < height:
        segments = _stored(_doubled(segments, step, levels), f"{path}/segments-{step}")
        step *= 2
    proofs = segments.where("level = 0").select("tree", "index", F.col("segment").alias("proof"))
    return _Tree(numbered.join(proofs, ["tree", "index"]), roots)


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.string(): "string", pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"`{f.name}` {kinds[f.type]}" for f in schema)


def build_manifest(documents: DataFrame, digest: Column, carried: dict[str, Column] | None = None) -> DataFrame:
    """A row per document with its leaf and the proof that leads to the root.

    ``digest`` is a document's hex digest (see :func:`leaf_digest`). Each language is a tree of leaves in order of
    ``doc_id``; a null language is one, too, and comes first. Every two nodes in a row
    become the hash of their hex digests, a last one alone becomes its own hash. Rows
    with the same ``doc_id``, or none, are ordered by digest.

    Returns ``doc_id, leaf, subroot, root``, for the tree of the language ``index, size, proof`` (the siblings'
    digests end to end), the same for the tree above as ``top_*``, and the ``carried``
    columns. An empty table has an empty manifest.
    """
    path = new_run_dir(documents.sparkSession, "manifest")
    more = {f"carried_{name}": column for name, column in (carried or {}).items()}
    leaves = documents.select(
        # Sorts like the language itself, with null first.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id", F.unhex(digest).alias("digest"), *(column.alias(name) for name, column in more.items()),
    )
    languages = _tree(leaves, ["doc_id"], f"{path}/languages", LEVELS)
    subroots = languages.roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("root").alias("digest"))
    top = _tree(subroots, ["language"], f"{path}/top", LEVELS)
    above = top.leaves.join(top.roots, "tree").select(
        F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", *(F.col(c).alias(f"top_{c}") for c in ("index", "size", "proof"))
    )
    shown = {"leaf": "digest", "subroot": "subroot", "root": "root"}
    return languages.leaves.join(_stored(above, f"{path}/above"), "tree").select(
        "doc_id", *(F.lower(F.hex(c)).alias(name) for name, c in shown.items()),
        "index", "size", "proof", "top_index", "top_size", "top_proof", *(F.col(name).alias(name.removeprefix("carried_")) for name in more),
    )


@F.pandas_udf(StringType())
def folded(digest: pd.Series, index: pd.Series, size: pd.Series, proof: pd.Series) -> pd.Series:
    """The root to which a proof leads from a leaf's hex digest."""
    found = []
    for node, i, n, siblings in zip(digest, index, size, proof, strict=True):
        siblings, at = siblings.hex(), 0
        while n > 1:
            sibling = ""
            if i ^ 1 < n:
                sibling, at = siblings[at : at + 64], at + 64
            node = hashlib.sha256((sibling + node if i & 1 else node + sibling).encode()).hexdigest()
            i, n = i >> 1, (n + 1) >> 1
        found.append(node)
    return pd.Series(found, dtype=object)


def verify(manifest: DataFrame, digest: str) -> DataFrame:
    """``manifest`` with the root to which ``digest``, a column of hex digests, leads, and whether it is the true one."""
    subroot = folded(digest, "index", "size", "proof")
    return manifest.withColumn("folded_root", folded(subroot, "top_index", "top_size", "top_proof")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def proof_digest() -> Column:
    """Hex SHA-256 of all siblings' hex digests from a leaf to the root."""
    return F.sha2(F.lower(F.hex(F.concat("proof", "top_proof"))), 256)
