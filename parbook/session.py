"""Session settings and the shared work folder.

Jobs that write (table refreshes, exports, streams) and jobs that checkpoint need
a folder every executor can reach. It is taken from the session's
``spark.checkpoint.dir`` - the shared folder a cluster names for checkpoints. Only
on a local master, where the one machine is the whole cluster, does an unset
setting fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied by ``configure`` where the caller
# has not chosen otherwise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution (coalescing, skew-join splitting) unless set otherwise."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="parbook-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"parbook-{job}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make ``parbook`` importable by executor Python workers (for the pandas UDF jobs).

    Zips the installed package once per Spark context and adds it with
    ``addPyFile``; Spark copies it to every executor. A deployment that installs
    the package on the executors does not need this, and it does no harm there.
    """
    import zipfile

    import parbook

    sc = spark.sparkContext
    if getattr(sc, "_parbook_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(parbook.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="parbook-pyfiles-"), "parbook.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._parbook_shipped = True
