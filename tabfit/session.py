"""Session helpers: shipping the package to Python workers and locating a
shared folder for written tables and checkpoints."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tabfit`` importable on Python workers (once per application).

    Functions used inside ``mapInPandas`` / ``applyInPandas`` are pickled by
    reference, so workers must be able to import this package.  The package
    is zipped on the driver and distributed with ``addPyFile``, which is what
    ``spark-submit --py-files`` does.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tabfit-code-")
    zpath = os.path.join(out_dir, "tabfit.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder this session uses for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when a local session names none, a fresh folder is made and set as
    the checkpoint folder.  On a cluster a missing setting is an error, since
    executors would each write to a disk of their own.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="tabfit-shared-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def output_path(spark: SparkSession, name: str, run_scoped: bool = False) -> str:
    """Path of a named output table under the shared folder.

    ``run_scoped`` adds a unique suffix, for scratch tables of one run.
    """
    base = shared_dir(spark).rstrip("/")
    if run_scoped:
        return f"{base}/tabfit/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/tabfit/{name}"
