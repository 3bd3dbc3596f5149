"""Versioned table folders: replace-on-write with readers that never see a
partial write.

A table folder holds complete versions ``v=<n>``; Spark commits each one with
a ``_SUCCESS`` marker at the end of the write.  Readers take the highest
committed version, so a reader that opens the folder during a write sees the
old content until the new version is committed, then the new one.  Writing
again never appends to or duplicates an earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder."""
    spark = df.sparkSession
    fs, p, jvm = _fs(spark, path)
    existing = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v="):
                try:
                    existing.append(int(name[2:]))
                except ValueError:
                    pass
    n = (max(existing) + 1) if existing else 0
    target = f"{path.rstrip('/')}/v={n}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of the table at ``path``."""
    vs = committed_versions(spark, path)
    if not vs:
        raise FileNotFoundError(f"no committed table version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v={vs[-1]}")


def read_version(spark: SparkSession, path: str, n: int) -> DataFrame:
    """Version ``n`` of the table at ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/v={n}")


def replace_models(df: DataFrame, path: str) -> DataFrame:
    """Make the model-sized table ``df`` all that any reader finds in the folder ``path``; returns it as read back.

    Every version stays complete under ``_versions``, which Spark's readers
    skip, so what was read before a replacement keeps working.  The latest one
    also lies in the folder itself, as one file.  The file before it is set
    aside under a name that readers skip, just before the new one takes its
    place.
    """
    spark = df.sparkSession
    fs, root, jvm = _fs(spark, path)
    inside = lambda *names: jvm.org.apache.hadoop.fs.Path(root, "/".join(names))
    version = spark.read.parquet(write_version(df, f"{path.rstrip('/')}/_versions"))
    staged = f"_staged-{uuid.uuid4().hex}"
    version.coalesce(1).write.parquet(f"{path.rstrip('/')}/{staged}")
    files = lambda folder: [s.getPath().getName() for s in fs.listStatus(folder) if s.isFile() and s.getPath().getName().startswith("part-")]
    shown, new = files(root), files(inside(staged))
    for name in shown:
        fs.rename(inside(name), inside(f"_past-{name}"))
    for name in new:
        fs.rename(inside(staged, name), inside(name))
    fs.delete(inside(staged), True)
    return version


def exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))


def write_numbered(df: DataFrame, path: str, n: int) -> bool:
    """Write ``df`` as version ``n`` unless that version is already committed.

    Streaming sinks number versions by micro-batch id, so a replayed batch
    after a restart finds its version committed and writes nothing.  Returns
    whether it wrote.
    """
    spark = df.sparkSession
    if n in committed_versions(spark, path):
        return False
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={n}")
    return True


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of every committed version at ``path`` (an append-only table of batch parts)."""
    vs = committed_versions(spark, path)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/v={v}" for v in vs])
