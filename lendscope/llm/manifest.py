"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The leaves of a tree are digests of rows in order; every run of ``RUN`` neighbouring nodes
becomes the digest of their digests, level by level, until one is left. A tree is built by
many builders at once, each for an aligned stretch of leaves that holds whole subtrees. A
builder appends each node to its log as soon as the node is complete, that is in postorder,
so it holds only one unfinished run per level. Its last entry is a leaf for the next round
of builders.

Where a node stands in a log follows from the sizes of the subtrees before it, in closed form
(``log_position``). So the logs need no index: the proof that a row belongs to the dataset, which
is all siblings on its way to the root, is read straight from those positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import stored, table
from lendscope.operators.ordered import running_sums

#: Nodes that become one node of the next level.
RUN = 3
#: Levels above the leaves that one builder completes: 729 leaves each.
BUILDER_LEVELS = 6
#: Hexadecimal digits of a digest.
DIGEST = 64


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > RUN**levels:
        levels += 1
    return levels


def build_log(leaves: list[str], levels: int) -> str:
    """All digests of a tree of ``levels`` levels above its leaves, in the order they are completed."""
    log: list[str] = []
    unfinished: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        unfinished[level].append(node)
        if len(unfinished[level]) == RUN and level < levels:
            close(level)

    def close(level: int) -> None:
        run, unfinished[level] = unfinished[level], []
        add(level + 1, digest("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if unfinished[level]:
            close(level)
    return "".join(log)


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a tree with so many leaves and levels."""
    last = (index + 1) * RUN**level
    if last <= leaves:
        # Written with its last leaf, after everything the leaves before had completed and its own descendants.
        return sum((last - 1) // RUN**k for k in range(levels + 1)) + level
    # A node whose last run is short is written at the end, after all whole subtrees and the short nodes below it.
    return sum(leaves // RUN**k for k in range(levels + 1)) + sum(leaves % RUN**k > 0 for k in range(level))


def siblings(log: str, index: int, leaves: int, levels: int) -> list[str]:
    """For each level from a leaf up, the digests of its run before and after its own ancestor."""
    path = []
    for level in range(levels):
        nodes = -(-leaves // RUN**level)
        first = index - index % RUN
        run = [DIGEST * log_position(level, i, leaves, levels) for i in range(first, min(first + RUN, nodes))]
        run = [log[at:at + DIGEST] for at in run]
        path += ["".join(run[:index - first]), "".join(run[index - first + 1:])]
        index //= RUN
    return path


def _levels(total: int, builder_levels: int) -> int:
    """Levels that each builder of a tree of ``total`` leaves completes."""
    return min(builder_levels, height(total))


@dataclass
class Forest:
    """Trees of any size. Each round's table has one row per builder: tree, segment, total (leaves of the
    tree in that round), members (its leaves, with what belongs to them) and log."""

    rounds: list[DataFrame]
    builder_levels: int

    def roots(self) -> DataFrame:
        """(tree, digest) of every tree."""
        return self.rounds[-1].select("tree", "digest")

    def paths(self, above: DataFrame | None = None) -> DataFrame:
        """(tree, index, digest, member, path, root) of every leaf.

        ``above`` (tree, path, root) goes on from the trees' roots to a common one.
        """
        for at, builders in reversed(list(enumerate(self.rounds))):
            if above is None:
                joined = builders.withColumns({"above": F.array().cast("array<string>"), "root": F.col("digest")})
            elif at == len(self.rounds) - 1:
                joined = builders.join(above.select("tree", F.col("path").alias("above"), "root"), "tree")
            else:
                joined = builders.join(above.select("tree", F.col("index").alias("segment"),
                                                    F.col("path").alias("above"), "root"), ["tree", "segment"])
            above = _member_paths(joined, self.builder_levels)
            if at:
                above = stored(above.drop("member", "digest"), "paths")
        return above


def _member_paths(builders: DataFrame, builder_levels: int) -> DataFrame:
    """One row per leaf of each builder with its siblings, its builder's log first and then ``above``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                total, log, above = (one.column(c)[0].as_py() for c in ("total", "log", "above"))
                members, levels = one.column("members").flatten(), _levels(total, builder_levels)
                paths = [siblings(log, i, len(members), levels) + above for i in range(len(members))]
                repeat = pa.array([0] * len(members), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [one.column("tree").take(repeat), *(members.field(c) for c in ("index", "digest", "member")),
                     pa.array(paths, pa.list_(pa.string())), one.column("root").take(repeat)],
                    ["tree", "index", "digest", "member", "path", "root"])

    member = builders.schema["members"].dataType.elementType["member"].dataType.simpleString()
    return builders.select("tree", "total", "members", "log", "above", "root").mapInArrow(
        extract, f"tree string, index bigint, digest string, member {member}, path array<string>, root string")


def build_trees(leaves: DataFrame, order: list[str], builder_levels: int) -> Forest:
    """Build a tree for each value of ``tree`` from its leaves (columns tree, digest, member) in ``order``."""
    placed = leaves.select("*", F.struct(*order).alias("_order"), F.lit(1).alias("_one"))
    nodes = running_sums(placed, ["tree"], "_order", ["_one"]).select(
        "tree", (F.col("cum__one") - 1).alias("index"), F.col("total__one").alias("total"), "digest", "member")
    rounds, width = [], RUN**builder_levels

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [build_log(members.values.field("digest").to_pylist(), _levels(total.as_py(), builder_levels))
                    for members, total in zip(batch.column("members"), batch.column("total"))]
            yield batch.append_column("log", pa.array(logs, pa.string()))

    while True:
        segment = F.floor(F.col("index") / width).alias("segment")
        grouped = nodes.groupBy("tree", segment).agg(
            F.first("total").alias("total"),
            # At most ``width`` leaves, whatever the size of the tree.
            F.sort_array(F.collect_list(F.struct("index", "digest", "member"))).alias("members"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema)
        rounds.append(stored(grouped.mapInArrow(write, f"{schema}, log string").withColumn(
            "digest", F.right("log", F.lit(DIGEST))), "tree-logs"))
        if rounds[-1].filter(F.col("total") > width).isEmpty():
            return Forest(rounds, builder_levels)
        nodes = rounds[-1].select("tree", F.col("segment").alias("index"),
                                  F.ceil(F.col("total") / width).alias("total"), "digest",
                                  F.lit(None).cast("int").alias("member"))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    levels = F.sequence(F.lit(0), F.size(path) - 2, F.lit(2))
    up = F.aggregate(levels, leaf, lambda node, i: F.sha2(F.concat(F.get(path, i), node, F.get(path, i + 1)), 256))
    return F.when(F.size(path) > 0, up).otherwise(leaf)


def manifest_proofs(rows: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                    builder_levels: int = BUILDER_LEVELS) -> DataFrame:
    """The proof of every row: ``id_col``, leaf, member, path, subroot, root.

    ``rows`` has ``source_col``, ``id_col``, leaf (the row's digest) and member (anything to be kept with
    it). Each source has a tree over its rows in ascending order of ids, and the sources' roots, a NULL
    source first, have one as well. Rows that repeat an id stand next to each other in the order of their
    digests, NULL ids come first, an empty table gives no proofs.
    """
    # NULL sorts before all others, also as a text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col("leaf").alias("digest"),
                                F.struct(F.col(id_col).alias("id"), "member").alias("member")), "leaves")
    documents = build_trees(leaves, ["member.id", "digest"], builder_levels)
    sources = build_trees(documents.roots().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("member")),
                          ["member"], builder_levels)
    subroots = stored(sources.paths(), "source-paths")
    root = sources.roots().first()
    return documents.paths(subroots.select(F.col("member").alias("tree"), "path", F.col("digest").alias("root"))).select(
        F.col("member.id").alias(id_col), F.col("digest").alias("leaf"), "member.member", "path",
        F.col("root").alias("subroot"), F.lit(root.digest if root else None).cast("string").alias("root"))


def detect_tampering(docs: DataFrame, tampered_text: Column, builder_levels: int = BUILDER_LEVELS) -> DataFrame:
    """Check every document, its text replaced by ``tampered_text``, against the manifest of the original ones.

    One row per input row: doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings from the leaf to
    the root), folded_root (what the changed document and those siblings give) and verified. Any column may be
    NULL, and repeated rows are leaves of their own. Columns besides doc_id, source, lang, n_chars and text
    don't belong to the manifest.
    """
    leaf = [row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
            for text in (F.col("text"), tampered_text)]
    rows = docs.select("doc_id", "source", leaf[0].alias("leaf"), leaf[1].alias("member"))
    proofs = manifest_proofs(rows, builder_levels=builder_levels)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"),
        folded(F.col("member"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A drill on the whole corpus: half of the documents lose their line breaks, and their proofs must tell."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return detect_tampering(table(spark, data_dir, "documents"),
                            F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
