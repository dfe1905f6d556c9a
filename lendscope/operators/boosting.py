"""Gradient-boosted trees for many models at once.

A search or a cross-validation fits many models to the same rows. Here the rows are encoded
once per training set, as blocks of small bin codes, and all models are fitted side by side:

* A level of a tree grows from sums of gradients per (node, column, bin). For every model, each
  block adds up its own rows, Spark adds up the blocks column by column, and only the best split of
  each node reaches the driver.
* A training set of bounded size needs no sums from others: one task takes its blocks and grows the
  whole model. That changes how often Spark is asked, not the result: gradients are rounded to
  fixed-point numbers, whose sums are exact in any order, so trees don't depend on how rows are dealt out.

The blocks also hold the rows that a model is not trained on, and every model returns the score of
each row, so out-of-fold and in-sample scores need no further pass.

A split either sends numbers up to a threshold to the left, or rows without a given text value. Row
and column shares are drawn for every tree from hashes of the row's key and the seed.
"""

from __future__ import annotations

import json
import math
import os
import pickle
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import job_dir

#: Gradients are multiples of this: sums stay exact for a thousand million rows of common weights.
STEP = 2.0**-20
#: Added to the second derivatives of every node, against leaves that rest on very little.
SHRINKAGE = 1.0
#: Most bins of a number column; columns with fewer distinct values keep each one apart.
MAX_BINS = 63
#: Rows of one block, and the most rows of a training set that a single task learns from.
ROWS_PER_BLOCK = 50_000
ROWS_PER_TASK = 400_000
#: Rows whose gradients are added up together.
ROWS_IN_CACHE = 2**15
#: Most combinations of bins that columns summed together have, for nodes with many rows and with few.
JOINT_BINS = 2**12, 2**8

NODE_FIELDS = ("column", "bin", "left", "right", "value", "gain", "cover")


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 100
    learning_rate: float = 0.1
    leaves: int = 31
    depth: int = 5
    min_rows_per_leaf: int = 20
    row_share: float = 1.0
    column_share: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class TreeModelSpec:
    """One model to fit: on which training set, from which columns, how labels 0 and 1 weigh."""

    name: int
    training_set: int
    settings: TreeSettings
    columns: tuple[int, ...]
    weights: tuple[float, float]
    #: Log-odds that all scores start from.
    base: float = 0.0


@dataclass
class Bins:
    """How many bins each column has; text columns have one per value, in no order."""

    sizes: list[int]
    is_text: list[bool]


# --------------------------------------------------------------------------- one level of one tree


class Layout:
    """Some columns' bins side by side, so that all of them are summed and compared at once."""

    def __init__(self, bins: "Bins", columns: np.ndarray):
        sizes = np.array(bins.sizes, np.int64)[columns]
        self.columns = columns
        self.sizes = sizes
        self.first = np.cumsum(sizes) - sizes
        self.width = int(sizes.sum())
        self._column_of = np.repeat(np.arange(len(columns)), sizes)
        self._text_bins = np.flatnonzero(np.array(bins.is_text, bool)[columns][self._column_of])
        self._codes, self._groups = None, {}

    def sums(self, codes: np.ndarray, rows: list[np.ndarray], parts: list[np.ndarray]) -> np.ndarray:
        """Each of ``parts`` and the number of rows, added up per (node, bin); node i has the rows ``rows[i]``."""
        node = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        out, rows = np.zeros((len(parts) + 1, len(rows), self.width)), np.concatenate(rows)
        # Some rows at a time and column by column, so that what is added up stays in the processor's cache.
        for start in range(0, len(rows), ROWS_IN_CACHE):
            some = slice(start, start + ROWS_IN_CACHE)
            self._add_sums(out, codes, rows[some], node[some], [part[rows[some]] for part in parts])
        return out

    def _joint(self, codes: np.ndarray, most: int) -> list[tuple[list[int], np.ndarray]]:
        """The columns in groups with at most ``most`` combinations of bins, and each row's combination there."""
        if self._codes is not codes:
            self._codes, self._groups = codes, {}
        if most not in self._groups:
            groups: list[list] = []
            for i in np.argsort(-self.sizes, kind="stable").tolist():
                size = int(self.sizes[i])
                group = next((g for g in groups if g[0] * size <= most), None)
                if group is None:
                    groups.append([size, [i]])
                else:
                    group[0] *= size
                    group[1].append(i)
            found = []
            for size, group in groups:
                joint = codes[self.columns[group[0]]]
                if len(group) > 1:
                    joint = joint.astype(np.int16)
                    for i in group[1:]:
                        joint *= np.int16(self.sizes[i])
                        joint += codes[self.columns[i]].astype(np.int16, copy=False)
                found.append((group, joint))
            self._groups[most] = found
        return self._groups[most]

    def _add_sums(self, out: np.ndarray, codes: np.ndarray, rows: np.ndarray, node: np.ndarray, parts: list[np.ndarray]) -> None:
        # Rows stand node by node.
        first_node, nodes = node[0], node[-1] - node[0] + 1
        node = node - first_node
        # The last part has whole numbers from 0 up. Where the row count fits below them, one sum holds both exactly.
        shift = 2.0 ** len(rows).bit_length()
        packed = (parts[-1].sum() + 1) * shift < 2**53
        weights = [*parts[:-1], parts[-1] * shift + 1] if packed else [*parts, None]
        found, first = np.empty((len(weights), nodes, self.width)), self.first.tolist()
        # Columns of a group share one pass over the rows. That pays unless combinations are far more than a node's rows.
        most = next((most for most in JOINT_BINS if 4 * len(rows) >= nodes * most), JOINT_BINS[-1])
        for group, joint in self._joint(codes, most):
            sizes = self.sizes[group].tolist()
            size = math.prod(sizes)
            at = node * size + joint.take(rows)
            for k, weight in enumerate(weights):
                for i, one in zip(group, _apart(np.bincount(at, weight, nodes * size).reshape(nodes, size), sizes)):
                    found[k, :, first[i]:first[i] + one.shape[1]] = one
        mine = out[:, first_node:first_node + nodes]
        if packed:
            whole = np.floor(found[-1] / shift)
            mine[:-2] += found[:-1]
            mine[-2] += whole
            mine[-1] += found[-1] - whole * shift
        else:
            mine += found

    def best_splits(self, sums: np.ndarray, total: np.ndarray, min_rows: int) -> list[tuple[float, int, int, np.ndarray]]:
        """Per node the split of highest gain: gain, column, bin, and what lies left of it. Ties go to the first column and bin."""
        found = []
        for i in range(sums.shape[1]):
            mine, all_rows = sums[:, i], total[:, i, None]
            # Every row is in one bin of each column, so each column before adds all rows to the running sum.
            left = np.cumsum(mine, axis=1) - all_rows * self._column_of
            left[:, self._text_bins] = all_rows - mine[:, self._text_bins]
            right = all_rows - left
            # Back from fixed-point numbers only now, when all rows are in.
            gain = _strength(left) + _strength(right) - _strength(all_rows)
            gain[(left[2] < min_rows) | (right[2] < min_rows)] = -np.inf
            k = int(np.argmax(gain))
            column = self._column_of[k]
            found.append((float(gain[k]), int(self.columns[column]), int(k - self.first[column]), left[:, k]))
        return found


def _apart(sums: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Sums per combination of bins as sums per bin of each column."""
    if len(sizes) == 1:
        return [sums]
    half = len(sizes) // 2
    both = sums.reshape(len(sums), math.prod(sizes[:half]), -1)
    return _apart(both.sum(axis=2), sizes[:half]) + _apart(both.sum(axis=1), sizes[half:])


def _strength(sums: np.ndarray) -> np.ndarray:
    """How much a leaf with these sums lowers the loss."""
    return (sums[0] * STEP) ** 2 / (sums[1] * STEP + SHRINKAGE)


class GrowingTree:
    """A tree that gains one level at a time; its nodes are rows of NODE_FIELDS."""

    def __init__(self, settings: TreeSettings, total: np.ndarray):
        self._settings = settings
        self.nodes: list[list] = []
        self._sums: list[np.ndarray] = []
        self.levels = 0
        self.frontier = self._splittable([self._add(total)])

    def _add(self, sums: np.ndarray) -> int:
        value = -sums[0] / (sums[1] + SHRINKAGE / STEP) * self._settings.learning_rate
        self.nodes.append([-1, 0, len(self.nodes), len(self.nodes), float(value), 0.0, float(sums[1] * STEP)])
        self._sums.append(sums)
        return len(self.nodes) - 1

    def _splittable(self, nodes: list[int]) -> list[int]:
        return [node for node in sorted(nodes) if self._sums[node][2] >= 2 * self._settings.min_rows_per_leaf]

    def smaller_side(self, node: int) -> int:
        """Of a node and its sibling the one with fewer rows; siblings are numbered 1 and 2, 3 and 4, and so on."""
        if not node:
            return node
        left = node - 1 + node % 2
        return left if self._sums[left][2] <= self._sums[left + 1][2] else left + 1

    def totals(self) -> np.ndarray:
        """The frontier's sums, one column per node."""
        return np.stack([self._sums[node] for node in self.frontier], axis=1)

    def split(self, best: list[tuple[float, int, int, np.ndarray]]) -> None:
        """Split the frontier's nodes by their best (gain, column, bin, sums to the left), highest gain first,
        while the tree may have more leaves."""
        leaves = (len(self.nodes) + 1) // 2
        new = []
        for node, (gain, column, code, left) in sorted(zip(self.frontier, best), key=lambda x: (-x[1][0], x[0])):
            if leaves >= self._settings.leaves or not gain > 1e-9:
                break
            sides = self._add(left), self._add(self._sums[node] - left)
            self.nodes[node][:4] = column, code, *sides
            self.nodes[node][5] = float(gain)
            new += sides
            leaves += 1
        self.frontier = self._splittable(new)
        self.levels += 1
        if self.levels == self._settings.depth or leaves >= self._settings.leaves:
            self.frontier = []

    def table(self) -> np.ndarray:
        return np.array(self.nodes, dtype=np.float64)


def step_down(tree: np.ndarray, held: dict[int, np.ndarray], codes: np.ndarray, is_text: np.ndarray) -> None:
    """Move the rows that each node holds one level down; leaves keep theirs."""
    for node in [node for node in held if tree[node, 0] >= 0]:
        column, code, left, right = tree[node, :4].astype(np.int64).tolist()
        rows = held.pop(node)
        found = codes[column].take(rows)
        goes_right = found == code if is_text[column] else found > code
        held[left], held[right] = rows[~goes_right], rows[goes_right]


def rows_of_nodes(tree: np.ndarray, codes: np.ndarray, is_text: np.ndarray) -> dict[int, np.ndarray]:
    """The rows that end in each node without children."""
    held = {0: np.arange(codes.shape[1])}
    while any(tree[node, 0] >= 0 for node in held):
        step_down(tree, held, codes, is_text)
    return held


def add_values(margin: np.ndarray, tree: np.ndarray, held: dict[int, np.ndarray]) -> np.ndarray:
    out = margin.copy()
    for node, rows in held.items():
        out[rows] += tree[node, 4]
    return out


# --------------------------------------------------------------------------- what a tree learns from


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A fresh pseudo-random number in [0, 1) per key and seed (the finalizer of a 64-bit hash)."""
    with np.errstate(over="ignore"):
        x = keys ^ (np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) / 2.0**64


def gradients(block: dict, margin: np.ndarray, spec: TreeModelSpec, tree: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which rows tree number ``tree`` is grown on, and all rows' gradients and second derivatives."""
    s = spec.settings
    used = block["trained"]
    if s.row_share < 1:
        used = used & (_mixed(block["keys"], s.seed * 1_000_003 + tree) < s.row_share)
    label = block["labels"]
    weight = np.where(label == 1, spec.weights[1], spec.weights[0])
    p = 1 / (1 + np.exp(-margin))
    return used, [np.rint((p - label) * weight / STEP), np.rint(p * (1 - p) * weight / STEP)]


def tree_columns(spec: TreeModelSpec, tree: int) -> np.ndarray:
    """The columns that tree number ``tree`` may split."""
    columns, share = np.array(spec.columns, np.int64), spec.settings.column_share
    if share >= 1:
        return columns
    keep = max(1, round(share * len(columns)))
    order = np.argsort(_mixed(columns.astype(np.uint64) + np.uint64(1), spec.settings.seed * 2_000_003 + tree))
    return np.sort(columns[order[:keep]])


def grow_alone(block: dict, bins: Bins, spec: TreeModelSpec) -> tuple[list[np.ndarray], np.ndarray]:
    """All trees of a model whose whole training set is in ``block``, and the score of each row."""
    codes, is_text = block["codes"], np.array(bins.is_text)
    margin, trees = np.full(codes.shape[1], spec.base), []
    for number in range(spec.settings.trees):
        used, parts = gradients(block, margin, spec, number)
        tree = GrowingTree(spec.settings, np.array([*(p[used].sum() for p in parts), used.sum()], np.float64))
        layout = Layout(bins, tree_columns(spec, number))
        held, sums = {0: np.arange(codes.shape[1])}, {}
        while tree.frontier:
            # Sums are exact, so those of the larger side are what the smaller one leaves of the parent's.
            counted = sorted({tree.smaller_side(node) for node in tree.frontier})
            added = layout.sums(codes, [held[node][used[held[node]]] for node in counted], parts)
            found = {node: added[:, i] for i, node in enumerate(counted)}
            for node in tree.frontier:
                if node not in found:
                    found[node] = sums[parent[node]] - found[tree.smaller_side(node)]
            sums = found
            tree.split(layout.best_splits(np.stack([sums[node] for node in tree.frontier], axis=1), tree.totals(),
                                          spec.settings.min_rows_per_leaf))
            parent = {int(child): node for node in sums for child in tree.nodes[node][2:4]}
            step_down(tree.table(), held, codes, is_text)
        trees.append(tree.table())
        margin = add_values(margin, trees[-1], held)
    return trees, margin


# --------------------------------------------------------------------------- on Spark

#: Trees after which the scores of spread-out training sets are written down again.
TREES_PER_STATE = 10
#: Runs of columns whose sums are brought together apart from each other, and bytes of sums that a task holds.
SLICES = 12
SUMS_PER_TASK = 200_000_000

RESULT = ("model int, trees binary, ids array<bigint>, labels array<double>, trained array<boolean>, "
          "margins array<double>")


@dataclass
class ColumnCodes:
    """How one column becomes bin codes: NULL counts as ``fill``, a number falls into the first bin
    whose upper edge it doesn't exceed, and a text has the code of its place among ``values``."""

    name: str
    is_text: bool
    fill: float | str
    values: list

    def codes(self, column: pa.Array) -> np.ndarray:
        if self.is_text:
            return pd.Index(self.values).get_indexer(column.fill_null(self.fill).to_pandas())
        numbers = column.cast(pa.float64()).fill_null(self.fill).to_numpy()
        return np.minimum(np.searchsorted(self.values, numbers), len(self.values) - 1)


def encode_blocks(rows: DataFrame, sets: dict[int, list[ColumnCodes]], id_col: str, label_col: str, fold_col: str,
                  rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(training_set, alone, data): all rows in blocks, with the bin codes of each training set.

    Training set ``s`` learns from the rows of all folds but ``s``. ``alone`` tells that it has at most
    ``rows_per_task`` rows, so that one task can learn from all its blocks.
    """
    names = sorted({c.name for columns in sets.values() for c in columns})
    n = rows.count()
    blocks = math.ceil(n / min(rows_per_task, ROWS_PER_BLOCK)) or 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches)
        if not whole.num_rows:
            return
        whole = whole.combine_chunks()
        fold = whole["fold"].to_numpy()
        for training_set, columns in sets.items():
            codes = [c.codes(whole[c.name].combine_chunks()) for c in columns]
            most = max((len(c.values) for c in columns), default=0)
            data = {"ids": whole["id"].to_numpy(), "labels": whole["label"].to_numpy(),
                    "keys": whole["key"].to_numpy().astype(np.uint64), "trained": fold != training_set,
                    "codes": np.array(codes, np.int8 if most < 2**7 else np.int16 if most < 2**15 else np.int32)}
            yield pa.RecordBatch.from_pydict({"training_set": pa.array([training_set], pa.int32()),
                                              "alone": [n <= rows_per_task],
                                              "data": pa.array([pickle.dumps(data)], pa.binary())})

    dealt = rows.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(id_col).alias("key"),
                        F.col(label_col).cast("double").alias("label"),
                        F.coalesce(F.col(fold_col), F.lit(-2)).cast("int").alias("fold"), *names)
    return dealt.repartition(blocks, "id").sortWithinPartitions("id").mapInArrow(
        encode, "training_set int, alone boolean, data binary")


def _result(model: int, trees: list[np.ndarray] | None, block: dict, margin: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([model], pa.int32()), pa.array([pickle.dumps(trees) if trees is not None else None], pa.binary()),
               *(pa.array([block[name]]) for name in ("ids", "labels", "trained")), pa.array([margin])]
    return pa.RecordBatch.from_arrays(columns, ["model", "trees", "ids", "labels", "trained", "margins"])


class FittedModels:
    """What ``fit_models`` returns: trees and scores of every model, kept in the shared folder."""

    def __init__(self, table: DataFrame):
        self._table = table

    def trees(self, model: int) -> list[np.ndarray]:
        found = self._table.filter((F.col("model") == model) & F.col("trees").isNotNull()).select("trees").first()
        return pickle.loads(found.trees)

    def scores(self) -> DataFrame:
        """(model, id, label, trained, probability) of every row in the blocks."""
        each = F.explode(F.arrays_zip("ids", "labels", "trained", "margins")).alias("r")
        return self._table.select("model", each).select(
            "model", F.col("r.ids").alias("id"), F.col("r.labels").alias("label"), F.col("r.trained").alias("trained"),
            (1 / (1 + F.exp(-F.col("r.margins")))).alias("probability"))


def fit_models(blocks: DataFrame, bins: dict[int, Bins], specs: list[TreeModelSpec]) -> FittedModels:
    """Fit all ``specs`` side by side on ``blocks`` (from ``encode_blocks``)."""
    spark = blocks.sparkSession
    folder = job_dir(spark, "boosted-models")
    blocks.write.parquet(os.path.join(folder, "blocks"))
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    small = {row[0] for row in blocks.filter("alone").select("training_set").distinct().collect()}
    alone = [spec for spec in specs if spec.training_set in small]
    spread = [spec for spec in specs if spec.training_set not in small]
    results = []
    if alone:
        results.append(_fit_alone(blocks, bins, alone))
    if spread:
        results.append(_fit_spread(blocks, bins, spread, os.path.join(folder, "states")))
    for i, result in enumerate(results):
        result.write.parquet(os.path.join(folder, "models", f"part={i}"))
    return FittedModels(spark.read.parquet(os.path.join(folder, "models")))


def _fit_alone(blocks: DataFrame, bins: dict[int, Bins], specs: list[TreeModelSpec]) -> DataFrame:
    """One task per model, each with the blocks of its training set; the longest work begins first."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((spec.as_py(), data.as_py()) for batch in batches for spec, data in zip(batch.column("spec"), batch.column("data")))
        for packed, group in groupby(rows, key=lambda row: row[0]):
            spec, parts = pickle.loads(packed), [pickle.loads(data) for _, data in group]
            block = {name: np.concatenate([part[name] for part in parts], axis=-1) for name in parts[0]}
            del parts
            trees, margin = grow_alone(block, bins[spec.training_set], spec)
            yield _result(spec.name, trees, block, margin)

    ordered = sorted(specs, key=lambda spec: -spec.settings.trees)
    wanted = blocks.sparkSession.createDataFrame(
        [(i, spec.training_set, bytearray(pickle.dumps(spec))) for i, spec in enumerate(ordered)],
        "place int, training_set int, spec binary")
    return blocks.join(F.broadcast(wanted), "training_set").repartitionByRange(len(specs), "place").sortWithinPartitions(
        "place").select("spec", "data").mapInArrow(fit, RESULT)


def _fit_spread(blocks: DataFrame, bins: dict[int, Bins], specs: list[TreeModelSpec], folder: str) -> DataFrame:
    """Models whose training sets lie in many blocks: every level is one round of summing up."""
    spark = blocks.sparkSession
    done: dict[int, list[np.ndarray]] = {spec.name: [] for spec in specs}
    kept = 0  # trees that the margins in the stored blocks include
    state, at_hand = blocks, _at_hand(blocks)

    def scored(data: bytes, training_set: int, trees: dict, wanted: Collection[int]) -> Iterator[tuple[TreeModelSpec, dict, np.ndarray]]:
        """The ``wanted`` models of a block with their margins, after the trees grown since the block was written."""
        block = pickle.loads(data)
        is_text = np.array(bins[training_set].is_text)
        for spec in specs:
            if spec.training_set == training_set and spec.name in wanted:
                margin = block.get("margins", {}).get(spec.name)
                margin = np.full(len(block["ids"]), spec.base) if margin is None else margin
                for tree in trees.get(spec.name, ()):
                    margin = add_values(margin, tree, rows_of_nodes(tree, block["codes"], is_text))
                yield spec, block, margin

    def recent() -> dict[int, list[np.ndarray]]:
        return {name: trees[kept:] for name, trees in done.items()}

    def best_of_level(number: int, growing: dict[int, GrowingTree | None]) -> dict[int, list]:
        """Per growing tree the best splits of its frontier, and the root's sums: one round over all blocks."""
        def add_up(stored: Iterator[tuple[int, bytes]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            added: dict[int, np.ndarray] = {}
            for training_set, data in stored:
                for spec, block, margin in scored(data, training_set, {}, growing):
                    used, parts = gradients(block, margin, spec, number)
                    tree, held = growing[spec.name], {0: np.arange(len(used))}
                    for _ in range(tree.levels if tree else 0):
                        step_down(tree.table(), held, block["codes"], np.array(bins[training_set].is_text))
                    rows = [held[node][used[held[node]]] for node in (tree.frontier if tree else [0])]
                    sums = Layout(bins[training_set], tree_columns(spec, number)).sums(block["codes"], rows, parts)
                    added[spec.name] = added[spec.name] + sums if spec.name in added else sums
                    if sum(a.nbytes for a in added.values()) > SUMS_PER_TASK:
                        yield from _sums_rows(added, active, bins, number)
                        added = {}
            yield from _sums_rows(added, active, bins, number)

        found: dict[int, list[BestSplit]] = {name: [] for name in growing}
        tasks = min(len(growing) * SLICES, spark.sparkContext.defaultParallelism)
        # There are thousands of these rounds, so each is one plain job without a query to plan.
        for best in at_hand.mapPartitions(add_up).reduceByKey(np.add, tasks, lambda key: key[0] * SLICES + key[1]).flatMap(
                _best_of_slice(active, bins, growing, number)).collect():
            found[best.model].append(best)
        return found

    def with_last_trees(stored: RDD) -> RDD:
        """The blocks at hand with the margins after each model's last tree, which the next level computes and keeps."""
        last = {name: done[name][-1:] for name in active}

        def add(block: tuple[int, bytes]) -> tuple[int, bytes]:
            margins = {spec.name: margin for spec, _, margin in scored(block[1], block[0], last, last)}
            return block[0], pickle.dumps(pickle.loads(block[1]) | {"margins": margins})

        return stored.map(add).persist(StorageLevel.MEMORY_AND_DISK)

    replaced = None
    for number in range(max(spec.settings.trees for spec in specs)):
        active = {spec.name: spec for spec in specs if number < spec.settings.trees}
        growing: dict[int, GrowingTree | None] = dict.fromkeys(active)
        while any(tree is None or tree.frontier for tree in growing.values()):
            open_trees = {name: tree for name, tree in growing.items() if tree is None or tree.frontier}
            level = best_of_level(number, open_trees)
            if replaced:
                replaced.unpersist()
                replaced = None
            for name, rows in level.items():
                tree = growing[name]
                if tree is None:
                    tree = growing[name] = GrowingTree(active[name].settings, np.array(rows[0].total))
                best: dict[int, BestSplit] = {}
                for row in sorted(rows, key=lambda row: (-row.gain, row.column)):
                    best.setdefault(row.node, row)
                if tree.frontier:
                    tree.split([(b.gain, b.column, b.bin, np.array(b.left)) for b in
                                (best[i] for i in range(len(tree.frontier)))])
        for name, tree in growing.items():
            done[name].append(tree.table())
        if (number + 1) % TREES_PER_STATE == 0:
            before = os.path.join(folder, str(kept))
            state = _with_margins(state, scored, recent(), os.path.join(folder, str(number + 1)))
            at_hand.unpersist()
            at_hand = _at_hand(state)
            if kept:
                _remove(spark, before)
            kept = number + 1
        else:
            replaced, at_hand = at_hand, with_last_trees(at_hand)

    trees = recent()
    at_hand.unpersist()
    if replaced:
        replaced.unpersist()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for training_set, data in zip(batch.column("training_set").to_pylist(), batch.column("data")):
                for spec, block, margin in scored(data.as_py(), training_set, trees, trees):
                    yield _result(spec.name, None, block, margin)

    models = spark.createDataFrame([(name, bytearray(pickle.dumps(grown))) for name, grown in done.items()],
                                   "model int, trees binary")
    return state.mapInArrow(finish, RESULT).unionByName(models, allowMissingColumns=True)


def _at_hand(blocks: DataFrame) -> RDD:
    """(training set, data) of all blocks. Every level reads them, so executors keep them."""
    return blocks.select("training_set", "data").rdd.map(lambda row: (row[0], bytes(row[1]))).persist(StorageLevel.MEMORY_AND_DISK)


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a state that this run wrote and a later one replaces, in whatever store it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _with_margins(state: DataFrame, scored, trees: dict, path: str) -> DataFrame:
    """The blocks written down again with the margins after ``trees``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for training_set, data in zip(batch.column("training_set").to_pylist(), batch.column("data")):
                margins = {}
                for spec, block, margin in scored(data.as_py(), training_set, trees, trees):
                    margins[spec.name] = margin
                yield pa.RecordBatch.from_pydict({"training_set": pa.array([training_set], pa.int32()), "alone": [False],
                                                  "data": [pickle.dumps(block | {"margins": margins})]})

    state.mapInArrow(write, state.schema).write.parquet(path)
    return state.sparkSession.read.parquet(path)


def _slices(layout: Layout) -> list[np.ndarray]:
    """A tree's columns in runs, whose best splits are found apart from each other."""
    return np.array_split(np.arange(len(layout.columns)), min(SLICES, len(layout.columns)))


def _sums_rows(added: dict[int, np.ndarray], specs: dict[int, TreeModelSpec], bins: dict[int, Bins],
               number: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Sums per (model, slice)."""
    for model, sums in added.items():
        layout = Layout(bins[specs[model].training_set], tree_columns(specs[model], number))
        for i, part in enumerate(np.split(sums, [layout.first[part[0]] for part in _slices(layout)[1:]], axis=2)):
            yield (model, i), part


class BestSplit(NamedTuple):
    """The best split of a node among some columns, with the sums to its left and of the whole node."""

    model: int
    node: int
    gain: float
    column: int
    bin: int
    left: np.ndarray
    total: np.ndarray


def _best_of_slice(specs: dict[int, TreeModelSpec], bins: dict[int, Bins], growing: dict[int, GrowingTree | None],
                   number: int) -> Callable[[tuple[tuple[int, int], np.ndarray]], list[BestSplit]]:
    def best(added: tuple[tuple[int, int], np.ndarray]) -> list[BestSplit]:
        (model, part), sums = added
        spec, tree = specs[model], growing[model]
        whole = Layout(bins[spec.training_set], tree_columns(spec, number))
        layout = Layout(bins[spec.training_set], whole.columns[_slices(whole)[part]])
        # Every row is in one bin of the first column.
        total = tree.totals() if tree else sums[:, :, :layout.sizes[0]].sum(axis=2)
        found = layout.best_splits(sums, total, spec.settings.min_rows_per_leaf)
        return [BestSplit(model, i, gain, c, b, left, total[:, i]) for i, (gain, c, b, left) in enumerate(found)]

    return best


# --------------------------------------------------------------------------- the fitted model


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees over a vector column ``features``; ``transform`` appends a ``probability`` vector.

    A row goes left where its feature is at most the node's threshold.
    """

    trees = Param(Params._dummy(), "trees", "node arrays as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, trees: str = "{}"):
        super().__init__()
        self._setDefault(trees="{}")
        self._set(**self._input_kwargs)

    def nodes(self) -> dict[str, np.ndarray]:
        """Arrays slot (-1 for leaves), threshold, left, right, value, gain and cover of all nodes, and the
        roots and base."""
        return {name: np.array(values) for name, values in json.loads(self.getOrDefault(self.trees)).items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = self.nodes()

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-margins(nodes, np.stack(features)))) if len(features) else [], dtype="float64")

        p = probability(vector_to_array("features"))
        return dataset.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")


def margins(nodes: dict[str, np.ndarray], features: np.ndarray) -> np.ndarray:
    """The log-odds of each row of ``features``."""
    out, rows = np.full(len(features), float(nodes["base"])), np.arange(len(features))
    for root in nodes["roots"]:
        node = np.full(len(features), root)
        while (nodes["slot"][node] >= 0).any():
            left = features[rows, np.maximum(nodes["slot"][node], 0)] <= nodes["threshold"][node]
            node = np.where(left, nodes["left"][node], nodes["right"][node])
        out += nodes["value"][node]
    return out


def to_model(trees: list[np.ndarray], base: float, slot_of) -> BoostedTreesModel:
    """A model over feature vectors; ``slot_of(column, bin)`` gives a split's slot and threshold there."""
    nodes: dict[str, list] = {name: [] for name in ("slot", "threshold", "left", "right", "value", "gain", "cover", "roots")}
    for tree in trees:
        start = len(nodes["slot"])
        nodes["roots"].append(start)
        for column, code, left, right, value, gain, cover in tree.tolist():
            slot, threshold = slot_of(int(column), int(code)) if column >= 0 else (-1, 0.0)
            for name, x in (("slot", slot), ("threshold", threshold), ("left", start + int(left)),
                            ("right", start + int(right)), ("value", value), ("gain", gain), ("cover", cover)):
                nodes[name].append(x)
    return BoostedTreesModel(trees=json.dumps(nodes | {"base": base}))
