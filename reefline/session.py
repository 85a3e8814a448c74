"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import secrets
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Of a repeated key in a JSON object the last value counts, as in other JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Remove checkpoint files of batches that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "reefline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and lineage cuts live below it. On a
    cluster it must be a shared file system; the library never picks a
    machine-local folder by itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running "
                "jobs that checkpoint or keep streaming state")
        # A single-machine session: everything runs on this host, so a private
        # scratch folder is shared by construction.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reefline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def tracking_salt(spark: SparkSession) -> str:
    """The secret from which tracking codes are made.

    It is the setting ``spark.reefline.trackingSalt``. Where that is not set, a random secret is drawn once and kept in
    the shared checkpoint folder, so later runs give the same codes.
    """
    salt = spark.conf.get("spark.reefline.trackingSalt", None)
    if not salt:
        folder = f"{checkpoint_root(spark)}/tracking-salt"
        spark.createDataFrame([(secrets.token_hex(32),)], "salt string").coalesce(1).write.mode("ignore").parquet(folder)
        salt = spark.read.schema("salt string").parquet(folder).first().salt
    return salt
