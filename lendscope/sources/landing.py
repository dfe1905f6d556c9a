"""Landing raw tables once into typed columnar tables.

Each raw table is read with its declared schema (integers as bigint, fractions as
double, text as string, times as timestamp); a declared column missing from the
input fails that table. NaN in doubles becomes NULL and nothing else changes. The
NaN cells and rows are counted while the table is written (``DataFrame.observe``),
so landing reads the input once. A small manifest written after the table marks
it landed: a rerun skips it and reports the same numbers, so a stopped run
resumes with the tables still missing.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.sources.tables import RAW_SCHEMAS, table_path

RAW_TABLES = list(RAW_SCHEMAS)
_MANIFEST = "_LANDED.json"


class LandingError(RuntimeError):
    pass


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def declared(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The raw table read with its declared schema; fails when a declared column is absent."""
    schema = T._parse_datatype_string(RAW_SCHEMAS[name])
    present = set(spark.read.parquet(source).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise LandingError(f"{name}: declared columns missing from the input: {', '.join(missing)}")
    # Read as stored, then cast to the declared types (integers widen to bigint).
    raw = spark.read.parquet(source)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def land_table(spark: SparkSession, source: str, name: str, target: str) -> dict:
    """Land one table unless already landed; returns its manifest."""
    manifest_path = posixpath.join(target, _MANIFEST)
    existing = _read_text(spark, manifest_path)
    if existing is not None:
        return json.loads(existing)
    df = declared(spark, source, name)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    nan_cells = reduce(lambda a, b: a + b, [F.isnan(F.col(c)).cast("bigint") for c in doubles], F.lit(0).cast("bigint"))
    obs = Observation(f"land_{name}")
    cleaned = df.withColumn("_nan", nan_cells).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_nan"), F.lit(0)).alias("nan")
    ).drop("_nan").select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name) if f.name in doubles else F.col(f.name)
        for f in df.schema.fields
    ])
    # Every attempt has its own folder; the manifest names the one that counts.
    attempt = f"data-{uuid.uuid4().hex}"
    cleaned.write.mode("errorifexists").parquet(posixpath.join(target, attempt))
    metrics = obs.get
    manifest = {"table_name": name, "row_count": int(metrics["rows"]), "column_count": len(df.columns),
                "nan_nulled": int(metrics["nan"]), "data": attempt}
    _write_text(spark, manifest_path, json.dumps(manifest))
    return manifest


def landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    target = posixpath.join(landing_dir, name)
    manifest = _read_text(spark, posixpath.join(target, _MANIFEST))
    if manifest is None:
        raise LandingError(f"{name}: not landed under {landing_dir}")
    return spark.read.parquet(posixpath.join(target, json.loads(manifest)["data"]))


def land_all(spark: SparkSession, source_dir: str, landing_dir: str, names: list[str] | None = None) -> DataFrame:
    """Land every raw table not yet landed; one row per table with its counts."""
    rows, failures = [], []
    for name in names or RAW_TABLES:
        try:
            rows.append(land_table(spark, table_path(source_dir, name), name, posixpath.join(landing_dir, name)))
        except LandingError as err:
            failures.append(str(err))
    if failures:
        raise LandingError("; ".join(failures))
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["column_count"], r["nan_nulled"]) for r in rows],
        "table_name string, row_count bigint, column_count int, nan_nulled bigint",
    )
