"""Near-duplicate documents by SimHash fingerprints, searched by a generalised pigeonhole rule.

A fingerprint sums up the hashes of a text's word shingles in 64 bits. To find all pairs
that differ in at most d bits, the bits are dealt into m partitions, bits that tend to
agree sharing one, and partition i gets a threshold t_i so that the thresholds add up to
d - m + 1. Two fingerprints within d bits then lie within t_i bits in some partition i; a
threshold of -1 leaves a partition out. The thresholds are the ones with the fewest
expected candidates, found by dynamic programming on statistics of all fingerprints.

Fingerprints that meet in a bucket of some partition are verified bit by bit, pair by pair
where few meet. Where many do, as in a large group of near copies, pairs would grow with the
square of the group; these go through midpoints: two fingerprints are within d bits exactly
when some 64-bit value lies within half of d from each. A midpoint has few neighbours (65
for d = 2), so the links stay in proportion to the fingerprints. Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.rows import TEXT_KEY, keep_rows, stored, table, text_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64
#: Fingerprints in a bucket that are compared pair by pair; a larger bucket goes through midpoints.
COMPARED = 64
ROOT = "_root"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: ASCII letters lowered, words split at ASCII white space."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for block in range(0, n, 65536):
        bits = np.unpackbits(hashes[block:block + 65536].view(np.uint8), bitorder="little").reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, TEXT_KEY, fp) per row; fp is the fingerprint as a signed 64-bit integer."""
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias(TEXT_KEY),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))], ["id", TEXT_KEY, "fp"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(compute, f"id {id_type}, {TEXT_KEY} bigint, fp bigint")


# --------------------------------------------------------------------------- the search plan

def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both set."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8)
            bits = np.unpackbits(values, bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1, dtype=np.int32)),
                                          pa.array(np.append(both.ravel(), rows))], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(partial, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect()
    total = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        total[cell] = n
    return int(total[-1]), total[:-1].reshape(BITS, BITS)


def correlated_partitions(rows: int, both: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in m partitions of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    close = np.abs((both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, parts = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), m)):
        part = [min(left)]
        left.discard(part[0])
        while len(part) < size:
            best = max(sorted(left), key=lambda b: close[b, part].sum())
            part.append(best)
            left.discard(best)
        parts.append(sorted(part))
    return parts


def expected_costs(rows: int, share: np.ndarray, part: list[int], top: int) -> list[float]:
    """Expected candidate pairs plus probes of a partition for the thresholds -1, 0 .. top."""
    distances = np.array([1.0])
    for differ in 2 * share[part] * (1 - share[part]):
        distances = np.convolve(distances, [1 - differ, differ])
    costs, probes = [0.0], 0.0
    for t in range(top + 1):
        probes += float(rows) * len(list(combinations(part, t)))
        costs.append(probes + rows * (rows - 1) / 2 * float(distances[:t + 1].sum()))
    return costs


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (-1 or more, one per partition) adding up to ``total`` at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(options, start=-1):
                if spent + t not in step or cost + extra < step[spent + t][0]:
                    step[spent + t] = (cost + extra, [*chosen, t])
        best = step
    return best[total]


def search_plan(rows: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The partitions (lists of bits) in use and their thresholds."""
    share = np.diag(both) / max(rows, 1)
    plans = []
    for m in range(1, max_distance + 3):
        parts = correlated_partitions(rows, both, m)
        cost, thresholds = allocate([expected_costs(rows, share, p, min(max_distance, 2)) for p in parts],
                                    max_distance - m + 1) if m > 1 or max_distance <= 2 else (np.inf, [])
        plans.append((cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


# --------------------------------------------------------------------------- probe and verify

def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], radius: int) -> Column:
    """(flip, distance) for every choice of at most ``radius`` of the bits."""
    return F.array(*[F.struct(F.lit(_mask(c)).cast("bigint").alias("flip"), F.lit(r).alias("distance"))
                     for r in range(radius + 1) for c in combinations(bits, r)])


def _probes(part: int, bits: list[int], threshold: int) -> Column:
    """The buckets of one partition that a fingerprint visits; it lies in its own one."""
    value = F.col("fp").bitwiseAND(F.lit(_mask(bits)).cast("bigint"))
    return F.transform(_flips(bits, threshold), lambda f: F.struct(
        F.lit(part).alias("part"), value.bitwiseXOR(f["flip"]).alias("value"),
        (f["distance"] == 0).cast("int").alias("own")))


def shared_buckets(distinct: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, fp, n) of the buckets where a fingerprint meets another one; n is how many meet."""
    probes = F.flatten(F.array(*[_probes(i, bits, t) for i, (bits, t) in enumerate(plan)]))
    rows = distinct.select("fp", F.explode(probes).alias("p")).select("fp", "p.*")
    sizes = rows.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("owners")).filter(
        "n > 1 and owners > 0").select("part", "value", "n")
    return rows.drop("own").join(sizes, ["part", "value"])


def compared_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (a, b) within ``max_distance`` bits that share a bucket; for small buckets."""
    members = buckets.groupBy("part", "value").agg(F.collect_list("fp").alias("m"))
    near = lambda a: F.transform(
        F.filter("m", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)),
        lambda b: F.struct(a.alias("a"), b.alias("b")))
    return members.select(F.explode(F.flatten(F.transform("m", near))).alias("p")).select("p.*").distinct()


def links_within(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints which pairs within
    ``max_distance`` bits connect, found through midpoints."""
    near, far = max_distance // 2, (max_distance + 1) // 2
    around = candidates.select("fp", F.explode(_flips(list(range(BITS)), far)).alias("f")).select(
        F.col("fp").bitwiseXOR(F.col("f.flip")).alias("midpoint"),
        F.struct((F.col("f.distance") > near).alias("outer"), "fp").alias("member"))
    groups = around.groupBy("midpoint").agg(F.collect_list("member").alias("members")).filter(F.size("members") > 1)
    hub = F.array_min("members")
    return groups.filter(~hub["outer"]).select(hub["fp"].alias("a"), F.explode("members.fp").alias("b")).filter(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint (16 hex digits), component_id, TEXT_KEY, ROOT.

    component_id is the smallest id that can be reached over links of at most
    ``max_distance`` differing bits. NULL and empty texts have fingerprint zero and link
    like any other; a NULL id is never a component's smallest unless it has no other.
    Components can share a component_id where ids are NULL or repeated; ROOT, the smallest
    fingerprint, tells them apart.
    Repeated rows give repeated results, an empty table an empty one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    rows, both = bit_statistics(distinct)
    plan = search_plan(rows, both, max_distance)
    buckets = stored(shared_buckets(distinct, plan), "shared-buckets")
    crowded = buckets.filter(F.col("n") > COMPARED).select("fp").distinct()
    links = compared_links(buckets.filter(F.col("n") <= COMPARED), max_distance).unionByName(
        links_within(crowded, max_distance))
    components = connected_components(links)
    rooted = distinct.join(components, distinct.fp == components.node, "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id", F.col("root").alias(ROOT))
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        TEXT_KEY, ROOT)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all columns.
    Of rows that share that id, the one with the smallest text key stays; a NULL id comes last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", TEXT_KEY))
    kept = near_duplicates(docs).groupBy(ROOT).agg(first.alias("first")).select("first.doc_id", f"first.{TEXT_KEY}")
    return keep_rows(docs, kept)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(table(spark, data_dir, "documents")).drop(TEXT_KEY, ROOT)
