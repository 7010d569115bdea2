"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Jobs that must cut lineage or keep intermediate tables write them here, so
    that they survive the loss of an executor. The location is read from
    ``spark.checkpoint.dir``; callers that run without one (tests, notebooks)
    must set it on the session first.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    name = "-".join([*parts, uuid.uuid4().hex[:12]]) if parts else uuid.uuid4().hex
    return f"{base.rstrip('/')}/{name}"
