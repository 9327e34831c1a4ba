"""A tamper-proof manifest of a document collection: hash trees kept as append logs.

Every document is a leaf. The leaves of a source form a tree in which up to three
neighbours share a parent, and the roots of all sources form one more tree.

A tree is cut into aligned blocks of a fixed number of leaves. One builder for
each block appends leaves as they come and a parent as soon as its last child is
there, so its log holds the nodes in postorder. The blocks' last nodes are the
leaves of the next tier, until one node is left. A node's place in its log follows
from the sizes of the subtrees before it, so the siblings that prove a document
are read from the logs by their places; no node stores a link.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import stored

FANOUT = 3
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64


def leaf_hash(columns) -> Column:
    """SHA-256 over the values, each led by its length in bytes; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _join_hash(digests: bytes) -> bytes:
    return sha256(digests).hexdigest().encode()


def postorder_places(level: int, last_leaves: np.ndarray) -> np.ndarray:
    """Where the nodes ``level`` steps above their last leaves stand in the log.

    Before a node stand its last leaf, all leaves before that, the nodes that m
    leaves complete (m // 3 parents, m // 9 above those, and so on) and those that
    only its own last leaf completes, one on each level below it.
    """
    places, rest = level + last_leaves, last_leaves // FANOUT
    while rest.any():
        places, rest = places + rest, rest // FANOUT
    return places


def block_log(leaves: list[bytes], height: int) -> bytes:
    """The nodes over the leaves in the order of their completion, up to one node at ``height``."""
    log, open_runs = [], [[] for _ in range(height + 1)]

    def append(node, level):
        log.append(node)
        open_runs[level].append(node)
        if level < height and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level):
        node = _join_hash(b"".join(open_runs[level]))
        open_runs[level].clear()
        append(node, level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def least_height(n_leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while FANOUT**height < n_leaves:
        height += 1
    return height


def siblings(log: bytes, n_leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """By level and node: the digests of the siblings before and after it, read by their places."""
    nodes, found = log.decode(), []
    for level in range(height):
        width = FANOUT**level
        ends = np.minimum(np.arange(width, n_leaves + width, width), n_leaves)
        digest = [nodes[p:p + DIGEST] for p in (DIGEST * postorder_places(level, ends - 1)).tolist()]
        runs = [digest[i:i + FANOUT] for i in range(0, len(digest), FANOUT)]
        found.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
    return found


@dataclass
class Manifest:
    """The logs of all trees, by tier, and the numbered leaves that they stand on.

    ``leaves`` has the input's rows with tree, index and block; each of ``tiers``
    has tree, block, n (leaves in the block), height, log and top (its last node).
    """

    leaves: DataFrame
    tiers: list[DataFrame]

    def tops(self) -> DataFrame:
        """The root of every tree: columns tree and top."""
        rows = self.tiers[0].where("single")
        for tier in self.tiers[1:]:
            rows = rows.unionByName(tier.where("single"))
        return rows.select("tree", "top")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add index, each row's number in its tree by ``order``, and size, the tree's rows.

    Rows are dealt out by ranges of tree and order, so that many tasks share a
    large tree; the rows before a task's first one are counted by task.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("_row", F.monotonically_increasing_id()), "manifest_leaves")
    dealt = dealt.withColumn("_task", F.shiftright("_row", 33))
    counts = dealt.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    counts = counts.selectExpr(
        "tree", "_task", "_first", "sum(_n) OVER (PARTITION BY tree) AS size",
        "sum(_n) OVER (PARTITION BY tree ORDER BY _task) - _n AS _before")
    return (dealt.join(counts, ["tree", "_task"])
            .withColumn("index", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_task", "_first", "_before"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"index div {FANOUT**BLOCK_LEVELS}"))


def _logs(nodes: DataFrame) -> DataFrame:
    """One log for each block of the nodes (columns tree, block, index, size and node)."""
    def write(key, group):
        order = np.argsort(group["index"].to_numpy())
        leaves = [x.encode() for x in group["node"].take(pa.array(order)).to_pylist()]
        single = group["size"][0].as_py() == len(leaves)
        height = least_height(len(leaves)) if single else BLOCK_LEVELS
        log = block_log(leaves, height)
        values = (key[0], key[1], len(leaves), height, log, log[-DIGEST:].decode(), single)
        return pa.Table.from_pydict({n: [v.as_py() if isinstance(v, pa.Scalar) else v] for n, v in zip(
            ("tree", "block", "n", "height", "log", "top", "single"), values, strict=True)})

    return nodes.select("tree", "block", "index", "size", "node").groupBy("tree", "block").applyInArrow(
        write, "tree string, block long, n long, height long, log binary, top string, single boolean")


def build_trees(nodes: DataFrame, order: list[str]) -> Manifest:
    """Build the tree of every ``tree`` over its rows' ``node`` hashes in the given order."""
    leaves = stored(_in_blocks(_numbered(nodes, order)), "manifest_blocks")
    tiers, level = [], leaves
    while True:
        tiers.append(stored(_logs(level), "manifest_log"))
        rest = tiers[-1].where("NOT single")
        if rest.isEmpty():
            return Manifest(leaves, tiers)
        sizes = rest.groupBy("tree").agg(F.count("*").alias("size"))
        level = _in_blocks(rest.select("tree", F.col("block").alias("index"), F.col("top").alias("node"))
                           .join(sizes, "tree"))


def _block_paths(block: dict, leaves):
    """For some leaves of a block: the siblings before and after each node up to the tree's top."""
    levels = siblings(block["log"], block["n"], block["height"])
    for leaf in leaves:
        path = []
        for level in levels:
            path += level[leaf]
            leaf //= FANOUT
        yield path + block["path"]


def _paths(trees: Manifest, above: DataFrame, of_leaves: bool = False) -> DataFrame:
    """tree, index and path: the siblings before and after each node, from every block's last node up.

    With ``of_leaves``, from every leaf. ``above`` continues the path of every tree
    beyond its root (columns tree and path).
    """
    def extend(batches):
        for batch in batches:
            for block in batch.to_pylist():
                paths = list(_block_paths(block, range(block["n"])))
                first = block["block"] * FANOUT**BLOCK_LEVELS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * len(paths), pa.string()),
                     pa.array(range(first, first + len(paths)), pa.int64()),
                     pa.array(paths, pa.list_(pa.string()))], names=["tree", "index", "path"])

    known = None
    for level, tier in reversed(list(enumerate(trees.tiers))):
        last = tier.where("single").join(above, "tree").select("tree", F.col("block").alias("index"), "path")
        known = last if known is None else known.unionByName(last)
        if level or of_leaves:
            known = stored(_with_logs(tier, known).mapInArrow(
                extend, "tree string, index long, path array<string>"), "manifest_paths")
    return known


def _with_logs(tier: DataFrame, paths: DataFrame) -> DataFrame:
    return (tier.join(paths.withColumnRenamed("index", "block"), ["tree", "block"])
            .select("tree", "block", "n", "height", "log", "path"))


def proven_documents(rows: DataFrame) -> DataFrame:
    """Prove every document of a collection against the collection's root.

    ``rows`` has doc_id, source, leaf (the hash that the manifest is built from)
    and found (the hash of the copy to be checked). The result has doc_id, leaf,
    subroot (the source's), root, proof_sha256 (over the siblings' digests from
    the leaf to the root), folded_root (what ``found`` and these siblings give)
    and verified (whether that is the root).

    Leaves stand by doc_id, nulls first, and equal ones by hash; repeated rows
    are leaves of their own. A null source is one source, before all others. An
    empty table gives no rows.
    """
    # A mark before the name keeps a missing source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sources = build_trees(rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                      F.col("leaf").alias("node"), "found"), ["doc_id", "node", "found"])
    subroots = stored(sources.tops().select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                            F.col("top").alias("node")), "subroots")
    whole = build_trees(subroots, ["source"])
    start = whole.tops().select("tree", F.array().cast("array<string>").alias("path"))
    above = stored(_paths(whole, start, of_leaves=True).join(whole.leaves, ["tree", "index"]).select(
        F.col("source").alias("tree"), F.col("node").alias("subroot"), "path"), "subroot_paths")
    root = whole.tops().select("top")
    blocks = _with_logs(sources.tiers[0], _paths(sources, above.select("tree", "path")))

    def prove(key, leaves, logs):
        proofs, folded = [], []
        paths = _block_paths(logs.to_pylist()[0], (leaves["index"].to_numpy() % FANOUT**BLOCK_LEVELS).tolist())
        for node, path in zip(leaves["found"].to_pylist(), paths, strict=True):
            proofs.append(sha256("".join(path).encode()).hexdigest())
            for before, after in zip(path[::2], path[1::2], strict=True):
                node = sha256(f"{before}{node}{after}".encode()).hexdigest()
            folded.append(node)
        return pa.Table.from_arrays([leaves["tree"], leaves["doc_id"], leaves["node"], pa.array(proofs, pa.string()),
                                     pa.array(folded, pa.string())], names=_PROVEN)

    proven = sources.leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        prove, ", ".join(f"{c} {'long' if c == 'doc_id' else 'string'}" for c in _PROVEN))
    return proven.join(above.select("tree", "subroot"), "tree").select(
        "doc_id", "leaf", "subroot", root.scalar().alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root.scalar()).alias("verified"))


_PROVEN = ["tree", "doc_id", "leaf", "proof_sha256", "folded_root"]


def documents_against_manifest(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and prove each document, or the copy found of it, against it.

    ``docs`` has the columns of FIELDS. Where it also has ``found_<field>``, that is
    what the copy holds in the field; other fields count as unchanged.
    """
    copies = [F.col(f"found_{c}" if f"found_{c}" in docs.columns else c) for c in FIELDS]
    return proven_documents(docs.select("doc_id", "source", leaf_hash([F.col(c) for c in FIELDS]).alias("leaf"),
                                        leaf_hash(copies).alias("found")))
