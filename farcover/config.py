"""Session-level settings: shared folders and the size bounds behind plan choices."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Largest weighted table solved by the round-2 kernel in one Arrow task
# (its cost grows with the square of the rows).  Larger tables are solved
# by the distributed greedy cover.
SOLVER_MAX_ROWS_CONF = "farcover.solver.maxRows"
SOLVER_MAX_ROWS_DEFAULT = 20_000

# Largest small side that is broadcast after counting it.
BROADCAST_MAX_ROWS_CONF = "farcover.broadcast.maxRows"
BROADCAST_MAX_ROWS_DEFAULT = 200_000

# Largest center set inlined into expressions as literals.
LITERAL_CENTERS_MAX_CONF = "farcover.literalCenters.maxRows"
LITERAL_CENTERS_MAX_DEFAULT = 4096

# Candidates that a farthest-first pass brings together to keep picking among
# (rows of id and features; the picks stay exact whatever the value).  Spark trims
# groups before a shuffle only where at most 1,000 rows of each are wanted.
FARTHEST_FIRST_CANDIDATES_CONF = "farcover.farthestFirst.candidates"
FARTHEST_FIRST_CANDIDATES_DEFAULT = 999

# Where jobs write their result tables when no path is given.
OUTPUT_DIR_CONF = "farcover.output.dir"


def _int_conf(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def solver_max_rows(spark: SparkSession) -> int:
    return _int_conf(spark, SOLVER_MAX_ROWS_CONF, SOLVER_MAX_ROWS_DEFAULT)


def broadcast_max_rows(spark: SparkSession) -> int:
    return _int_conf(spark, BROADCAST_MAX_ROWS_CONF, BROADCAST_MAX_ROWS_DEFAULT)


def literal_centers_max(spark: SparkSession) -> int:
    return _int_conf(spark, LITERAL_CENTERS_MAX_CONF, LITERAL_CENTERS_MAX_DEFAULT)


def farthest_first_candidates(spark: SparkSession) -> int:
    return max(1, _int_conf(spark, FARTHEST_FIRST_CANDIDATES_CONF, FARTHEST_FIRST_CANDIDATES_DEFAULT))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # In local mode the machine's own disk is the shared folder; on a
        # cluster the folder must be named in spark.checkpoint.dir.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farcover-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative plans and job outputs need a "
            "folder shared by all executors"
        )
    return found


def output_root(spark: SparkSession) -> str:
    """Root folder for result tables: ``farcover.output.dir``, or a folder in the one named as checkpoint dir.

    It is the same for every session with that setting, so that a later one finds what an earlier one stored.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    named, _, _ = checkpoint_dir(spark).rstrip("/").rpartition("/")  # Spark adds a folder of each session's own
    return f"{named}/farcover-tables"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so reruns never collide."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def stable_output_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """A folder that depends only on the job, its source and its parameters, for tables that reruns go on with."""
    key = hashlib.md5("|".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/{key}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes the farcover package importable by Python workers that run its Arrow stages.

    When the shared checkpoint folder is a plain path, the package is zipped
    there once per session and added with ``addPyFile``; on other stores ship
    the package with ``--py-files`` instead.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    folder = checkpoint_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        return
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, f"farcover-package-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
