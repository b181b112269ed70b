"""Session helpers: building a session and finding shared scratch space.

Jobs that must materialize intermediate results (dense id assignment, iterative
PageRank, training steps) cut lineage with ``DataFrame.checkpoint()`` or by
writing a table.  Both land under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage that every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "kgframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins against dictionaries switch to
    broadcast only when runtime statistics prove the side small, and skewed join
    partitions (a class IRI that is the object of a tenth of all statements) are
    split.  The UI is off: batch jobs need no web server.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark uses it.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only a local-mode session, where the driver's disk is the whole
    cluster, may fall back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable by every executor"
            )
        root = tempfile.mkdtemp(prefix="kgframe-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named output folder for one run of ``job``.

    Every run writes into its own folder, so a rerun never overwrites or
    deletes what an earlier run wrote.
    """
    root = checkpoint_root(spark)
    return _join(root, "kgframe-runs", job, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def path_join(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return _join(root, *parts)


_SHIPPED: set[int] = set()


def ensure_workers_import(spark: SparkSession) -> None:
    """Make ``kgframe`` importable by Python workers of a local session.

    Jobs with NumPy or pandas kernels run Python on the workers, which must
    import this package.  On a cluster it is shipped with the application
    (``--py-files`` or an installed package); a local session whose working
    directory does not hold the package gets a zip of it through
    ``addPyFile``, once per context.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    package = os.path.dirname(os.path.abspath(__file__))
    if not sc.master.startswith("local") or os.path.abspath(os.getcwd()) == os.path.dirname(package):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="kgframe-py-"), "kgframe.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
