"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Keys that are looked up one by one in Parquet files; more are joined.
PROBED_KEYS = 1000

# Settings every job needs.  Times are reported in UTC; JSON bodies with a
# repeated key keep the last value, as the producers' JSON readers do.  Lists of
# keys reach Parquet as single values, which its Bloom filters can answer.
REQUIRED_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(PROBED_KEYS),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale but that a caller may override.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "logweir", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return prepare_session(builder.getOrCreate())


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session ``settings`` for what starts within the block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def keep(df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
    """Persist ``df`` in as many partitions as its size needs.  By default, Spark leaves a
    persisted shuffle in all of its partitions, and every read of a few rows runs them all."""
    with with_settings(df.sparkSession, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}):
        return df.persist(level)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs cut lineage and keep their intermediate tables here, never in a
    machine-local folder.  The folder comes from ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for work tables")
        # Local mode runs on one machine, so a scratch folder there is shared
        # by every task.
        root = tempfile.mkdtemp(prefix="logweir-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; ``fresh`` adds a unique leaf."""
    pieces = [checkpoint_root(spark), "logweir", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)
