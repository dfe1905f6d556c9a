"""Tables split by a hash of their key, so that an upsert rewrites only the parts it touches.

A table's rows lie in ``<path>/v=<n>/key_part=<p>/``. Version ``n`` holds only the parts written by it;
the file ``_PARTS.<n>`` names, for every part, the version that holds its rows. A version becomes current
with its commit marker (see ``sinks``), so readers never see half of an upsert, and no file is changed or
deleted. Readers that name their keys open only the parts these can lie in.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.session import shared_dir
from lendscope.sources.sinks import _fs, commit_version, current_version, next_version, upsert

#: Rows that a part holds when a table is created; what one task rewrites for a single changed row.
ROWS_PER_PART = 500_000
_PART = "key_part"


@dataclass
class _Layout:
    keys: list[str]
    parts: int
    schema: T.StructType
    versions: dict[int, int]  # part: the version that holds its rows

    def part(self) -> Column:
        # Equal numbers of different types hash differently, so keys take the table's types first.
        return F.pmod(F.xxhash64(*[F.col(k).cast(self.schema[k].dataType) for k in self.keys]), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self.part()).distinct().collect()}


def _layout(spark: SparkSession, path: str) -> _Layout | None:
    version = current_version(spark, path)
    if version is None:
        return None
    fs, file, jvm = _fs(spark, posixpath.join(path, f"_PARTS.{version}"))
    stream = fs.open(file)
    try:
        text = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    found = json.loads(text)
    return _Layout(found["keys"], found["parts"], T.StructType.fromJson(found["schema"]),
                   {int(p): v for p, v in found["versions"].items()})


def _read(spark: SparkSession, path: str, layout: _Layout, parts: set[int] | None = None) -> DataFrame:
    folders = [posixpath.join(path, f"v={v}", f"{_PART}={p}") for p, v in sorted(layout.versions.items())
               if parts is None or p in parts]
    # Parts written before a column was added have NULL there.
    return spark.read.schema(layout.schema).parquet(*folders) if folders else spark.createDataFrame([], layout.schema)


def _write(rows: DataFrame, path: str, layout: _Layout) -> DataFrame:
    """Write the parts that ``rows`` fill as the next version; all other parts stay as they are."""
    spark = rows.sparkSession
    version = next_version(spark, path)
    target = posixpath.join(path, f"v={version}")
    rows.withColumn(_PART, layout.part()).repartition(_PART).sortWithinPartitions(_PART, *layout.keys).write.mode(
        "errorifexists").partitionBy(_PART).parquet(target)
    fs, folder, jvm = _fs(spark, target)
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    written = {int(n.rpartition("=")[2]): version for n in names if n.startswith(f"{_PART}=")}
    layout = _Layout(layout.keys, layout.parts, rows.schema, layout.versions | written)
    text = json.dumps({"keys": layout.keys, "parts": layout.parts, "schema": rows.schema.jsonValue(),
                       "versions": layout.versions})
    out = fs.create(jvm.org.apache.hadoop.fs.Path(posixpath.join(path, f"_PARTS.{version}")), True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    commit_version(spark, path, version)
    return _read(spark, path, layout)


def create_keyed(rows: DataFrame, path: str, keys: list[str], parts: int) -> DataFrame:
    """Write all of ``rows`` as the current table at ``path``, split into ``parts``."""
    return _write(rows, path, _Layout(keys, parts, rows.schema, {}))


def read_keyed(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame | None:
    """The current table, None if there is none. With ``wanted`` (rows with the table's keys), at least the rows
    of these keys, from the parts that can hold them."""
    layout = _layout(spark, path)
    if layout is None:
        return None
    return _read(spark, path, layout, None if wanted is None else layout.touched(wanted))


def upsert_keyed(new: DataFrame, path: str) -> DataFrame:
    """Replace rows of the table at ``path`` whose key is in ``new``, and append the others of ``new``.

    Columns that the table has keep their types there.
    """
    spark = new.sparkSession
    layout = _layout(spark, path)
    shared_dir(spark)
    types = {f.name: f.dataType for f in layout.schema.fields}
    new = new.select(*[F.col(c).cast(types.get(c, new.schema[c].dataType)).alias(c) for c in new.columns]).checkpoint(eager=True)
    touched = layout.touched(new)
    return _write(upsert(_read(spark, path, layout, touched), new, layout.keys), path, layout) if touched else \
        _read(spark, path, layout)
