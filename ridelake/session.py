"""Where jobs keep their working state.

Tables, checkpoints and streaming progress must live on storage every executor
can reach.  The cluster names that place in ``spark.checkpoint.dir``; jobs read it
from the session.  Only a local-mode session without that setting gets a fresh
folder of its own, so single-machine runs and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    On a cluster this is ``spark.checkpoint.dir``; an unset value is an error
    there, because a machine-local folder would not be visible to executors.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_token() -> str:
    """A short unique id for run-scoped names (staging tables, scratch namespaces)."""
    return uuid.uuid4().hex[:12]


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-scoped folder under the shared working folder."""
    return f"{shared_dir(spark)}/ridelake/{purpose}-{new_token()}"
