"""Session settings, shared-storage scratch space and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Conf key naming a folder where jobs write their result tables when the caller
# gives no explicit output folder.
OUTPUT_DIR_CONF = "metrogrid.output.dir"

# Conf key naming the number of partitions that text lines are spread over before
# they are parsed; for feeds of few, unsplittable files.  Unset, nothing is moved.
INPUT_PARTITIONS_CONF = "metrogrid.input.partitions"

# Largest dimension table, in rows, that a join may broadcast.
BROADCAST_ROW_LIMIT = 1_000_000

_SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "metrogrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**_SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is taken and registered; on a cluster the setting must
    name shared storage, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="metrogrid-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """The explicit output folder, else the session's configured one, else a new
    folder under the checkpoint folder."""
    out = out_dir or spark.conf.get(OUTPUT_DIR_CONF, None) or scratch_path(spark, "output")
    return out.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it lies in here, and
    hand memory back as soon as they free it: workers outlive their tasks."""
    env = spark.sparkContext.environment
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if folder not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, env.get("PYTHONPATH")]))
    env.setdefault("MALLOC_MMAP_THRESHOLD_", str(4 << 20))
    env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared scratch folder and read
    it back: the lineage ends there, and a lost executor loses nothing."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger table is returned
    unhinted, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt over ``metrogrid.input.partitions`` partitions where that is set.

    A small file of one row group is read by one task; dealing its rows out keeps
    all cores busy during row-multiplying steps such as exploding hour slots.
    """
    n = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(n)) if n and not df.isStreaming else df
