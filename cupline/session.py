"""Session set-up and the shared work folder.

Jobs that write outputs or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so
no job ever deletes or overwrites files it did not make in the same run. Only
when no checkpoint folder is configured (a local run or a test) does the library
make its own under the system temp folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session settings every job relies on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # JSON objects may repeat a field name; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "cupline", conf: dict | None = None):
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets session options for writes and streams that start inside the block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Taken from the session's checkpoint folder or ``spark.checkpoint.dir``; when
    neither is set, a local session makes a private temp folder and registers it
    as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="cupline-work-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s", base)
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
