"""Session settings and the shared folder jobs write their state to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on: naive times are handled as wall-clock values, and
# adaptive execution re-plans joins and skewed shuffles from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "meterwise") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    Falls back to the SQL warehouse folder, which is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/meterwise/{label}-{uuid.uuid4().hex[:12]}"


_SENT: dict[str, tempfile.TemporaryDirectory] = {}  # by application; each goes when this process ends


def send_library(spark: SparkSession) -> None:
    """Give the library's modules to the Python workers, which need not have it installed then.

    Each application gets them once.
    """
    application = spark.sparkContext.applicationId
    if application in _SENT:
        return
    _SENT[application] = tempfile.TemporaryDirectory(prefix="meterwise-")
    package = Path(__file__).parent
    path = os.path.join(os.path.realpath(_SENT[application].name), "meterwise.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    spark.sparkContext.addPyFile(path)
