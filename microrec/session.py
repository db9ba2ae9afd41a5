"""Session-level helpers: where lineage-cutting checkpoints and job scratch data live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Iterative jobs (PageRank, label propagation) cut their lineage with reliable
    checkpoints, which must live on storage every executor can reach.  The folder
    is taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``);
    on a cluster this library never invents a machine-local one (in local mode,
    where one machine is the whole cluster, a fresh temporary folder is used).
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # One machine runs the driver and every task, so its own disk is shared storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="microrec-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for intermediate tables of one job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/microrec/{name}-{uuid.uuid4().hex[:12]}"


def workspace_path(spark: SparkSession, name: str) -> str:
    """A stable folder below the checkpoint folder, shared by the jobs of one application."""
    return f"{checkpoint_dir(spark).rstrip('/')}/microrec/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint so iterative plans stay short.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class RollingCheckpoints:
    """Checkpoints of an iterative job, of which only the latest ``keep`` stay on disk.

    A round's files are deleted once enough later rounds are stored, so a loop needs the room of a few
    rounds however long it runs.  The last ones stay for whoever reads the result.
    """

    def __init__(self, keep: int = 2):
        self.keep = keep
        self._stored: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` read from a new checkpoint; the oldest one beyond ``keep`` is deleted."""
        df = cut_lineage(df)
        self._stored.append(df)
        while len(self._stored) > self.keep:
            _delete_checkpoint(self._stored.pop(0))
        return df


def _delete_checkpoint(df: DataFrame) -> None:
    """Delete the files that :func:`cut_lineage` wrote for ``df``."""
    file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` already holds files (checked through the session's file system)."""
    try:
        spark.read.format("binaryFile").load(path).limit(1).count()
        return True
    except Exception as exc:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
