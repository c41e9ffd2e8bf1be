"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it.

Rows form one tree for each group, ordered by key.  Every ``WIDTH`` consecutive nodes become the
digest of their hex digests, until one node is left, the group's subroot; the
subroots, ordered by group, form one more tree in the same way.

An aligned block of ``SPAN`` nodes holds a level as one string of hex digests.  Fixed-width pieces
of it hash to the level above, and what stands left and right of a digest in its piece are the
siblings of its proof.  The roots of the blocks are the nodes of the next pass, so each pass
has 1/``SPAN`` of the nodes, and no task ever holds more than a block.

Defined results: null fields and groups count as values of their own, a null group first; rows of
equal keys are ordered by their digest; equal rows are separate leaves; a group of one
row has its leaf as subroot; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.common import read_table, stored

WIDTH = 16
# Levels that one pass hashes, and the nodes that a block holds for that.
LEVELS = 2
SPAN = WIDTH**LEVELS
DIGEST = 64
# Place of the partition number in the numbers of ``monotonically_increasing_id``.
PARTITION_BITS = 33

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of text parts one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each led by its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _level_above(level: Column) -> Column:
    piece = WIDTH * DIGEST
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / piece).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(level.substr(i * piece + 1, F.lit(piece)), 256)), "")


def _flanks(level: Column, place: Column) -> Column:
    """The siblings to the left and right of the digest at ``place``."""
    within = place % WIDTH
    left = level.substr((place - within) * DIGEST + 1, within * DIGEST)
    right = level.substr((place + 1) * DIGEST + 1, (WIDTH - 1 - within) * DIGEST)
    return F.struct(left.alias("left"), right.alias("right"))


def _numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` (tree, ...) with their place ``at`` in their tree and its ``depth``; and the greatest depth.

    Rows are sorted over ranges of (tree, ``order``); places come from the few counts of
    each range, so a tree of any size is numbered by many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", PARTITION_BITS)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(tree)
    depth = sum((size > WIDTH**k).cast("int") for k in range(15))
    starts = stored(counts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), depth.alias("depth")), "starts")
    placed = ordered.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift"), starts.agg(F.max("depth")).first()[0] or 0


def _proofs(nodes: DataFrame, height: int, one_tree: bool = False) -> DataFrame:
    """``nodes`` (tree, at, depth, digest, row) of trees up to ``height`` as (row, proof, tops).

    ``tops`` are the root of the node's own tree and, unless this is the ``one_tree`` of all
    subroots, the root above it.
    """
    block = F.floor(F.col("at") / SPAN)
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
    blocks = nodes.groupBy("tree", "depth", block.alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level_0", F.array_join("members.digest", ""))
    for k in range(LEVELS):
        # A tree that ends within this pass keeps its root on the levels above.
        above = F.when(F.col("depth") > k, _level_above(F.col(f"level_{k}"))).otherwise(F.col(f"level_{k}"))
        blocks = blocks.withColumn(f"level_{k + 1}", above)
    blocks = stored(blocks, "blocks")
    root = F.col(f"level_{LEVELS}")
    roots = blocks.select("tree", F.col("block").alias("at"), F.greatest(F.col("depth") - LEVELS, F.lit(0)).alias("depth"),
                          root.alias("digest"), F.struct("tree", "block").alias("row"))
    if height > LEVELS:
        above = _proofs(roots, height - LEVELS, one_tree)
    elif one_tree:
        above = roots.select("row", F.array().cast("array<struct<left:string,right:string>>").alias("proof"), F.array("digest").alias("tops"))
    else:
        subroots, depth = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest",
                                                 F.struct("row", "digest").alias("row")), "group")
        above = _proofs(subroots.drop("group"), depth, one_tree=True)
        above = above.select("row.row", "proof", F.concat(F.array("row.digest"), "tops").alias("tops"))
    above = above.select("row.tree", "row.block", F.col("proof").alias("rest"), "tops")
    joined = blocks.drop(f"level_{LEVELS}").join(above, ["tree", "block"])
    leaves = joined.select("depth", *[f"level_{k}" for k in range(LEVELS)], "rest", "tops", F.explode("members").alias("node"))
    place = F.col("node.at") % SPAN
    steps = []
    for k in range(LEVELS):
        steps.append(F.when(F.col("depth") > k, _flanks(F.col(f"level_{k}"), place.cast("int"))))
        place = F.floor(place / WIDTH)
    return leaves.select("node.row", F.concat(F.array_compact(F.array(*steps)), "rest").alias("proof"), "tops")


def merkle_proofs(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` (``group``, ``key``, leaf and any others) with ``subroot``, ``root`` and ``proof``, the siblings of each level."""
    # A null group comes first and differs from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    # Cutting ranges reads the rows twice, so their texts are hashed before.
    nodes, height = _numbered(stored(rows, "leaves"), "key", "digest")
    found = _proofs(nodes.drop("key"), height)
    return found.select("row.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "proof")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, checked against texts that lost their capitals in about a fifth of the rows."""
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = [F.translate("text", capitals, capitals.lower()) if name == "text" else F.col(name) for name in FIELDS]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf_digest(*map(F.col, FIELDS)).alias("leaf"),
                         F.when(chosen, leaf_digest(*tampered)).alias("tampered"))
    rows = merkle_proofs(leaves, "source", "doc_id")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                       folded(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
