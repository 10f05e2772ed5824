"""Session-level helpers: where lineage cuts and job outputs are written.

Iterative jobs (link rank, HITS) and dense numbering cut their lineage with
reliable checkpoints, which must live in a folder every executor can reach.
The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a
``local[...]`` session without that setting gets a private scratch folder,
because there the driver's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.linkrank.outputDir"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set from
    ``spark.checkpoint.dir`` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative jobs checkpoint their state there"
        )
    return sc.getCheckpointDir()


def bound_batches(spark: SparkSession | None = None) -> None:
    """Let text reach Python in batches of a few megabytes.

    Spark's own bound of 64 MB a batch costs several times that in every task
    once texts are long.  A session that sets the bound keeps it.
    """
    spark = spark or SparkSession.active()
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, "4m")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    The result survives the loss of executors, keeps the partitioning of
    ``df`` and has a short plan, so loops do not grow their plans.  An eager
    checkpoint computes ``df`` once, in the job that writes it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.linkrank.outputDir`` when set, else a folder beside the
    checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/outputs"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share a folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def current_path(spark: SparkSession, job: str, table: str) -> str:
    """Folder of a job's output table, as its newest run with a complete one wrote it.

    A table counts once Spark has committed it, so readers pass from one
    version to the next at once and never see a part.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/{job}/run-*/{{{table},{table}.retry-*}}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if not found:
        raise LookupError(f"no run of {job} has written {table}")
    return max(str(status.getPath().getParent()) for status in found)


def current_table(spark: SparkSession, job: str, table: str) -> DataFrame:
    """The newest complete version of a job's Parquet table."""
    return spark.read.parquet(current_path(spark, job, table))


def current_lines(spark: SparkSession, job: str, table: str) -> DataFrame:
    """The newest complete version of a job's text export, one ``line`` a row."""
    return spark.read.text(current_path(spark, job, table)).withColumnRenamed("value", "line")


def input_versions(spark: SparkSession, *paths: str) -> tuple[str, ...]:
    """The paths with size and time of change, so that changed inputs are told apart."""
    found = []
    for path in paths:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found.append(f"{path} {fs.getContentSummary(hadoop_path).getLength()} {fs.getFileStatus(hadoop_path).getModificationTime()}")
    return tuple(found)


def resumed_run_dir(spark: SparkSession, job: str, last: str, *inputs: str) -> str:
    """The folder of the newest run of ``job`` over ``inputs`` if it stopped before its
    ``last`` table, else a fresh one.  Runs over equal inputs must follow each other."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/{job}/run-*/{RunFolder.mark(inputs)}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if found:
        newest = max(str(status.getPath().getParent()) for status in found)
        if RunFolder(spark, newest, *inputs).done(last) is None:
            return newest
    return new_run_dir(spark, job)


class RunFolder:
    """The output folder of one job run, which a rerun can resume.

    A stage's table counts as complete once Spark's committer has written its
    ``_SUCCESS`` marker.  Rerunning with the same folder reuses complete
    stages; a stage left half-written by a stopped run is written again
    beside it (``<name>.retry-<id>``), so nothing is ever deleted.  A folder
    belongs to the ``inputs`` of its first run, and others are refused.
    """

    def __init__(self, spark: SparkSession, path: str, *inputs: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_class = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        mark = self.mark(inputs)
        marks = self._fs.globStatus(self._path_class(f"{self.path}/_inputs-*")) or []
        if any(status.getPath().getName() != mark for status in marks):
            raise ValueError(f"{self.path} holds a run over other inputs than {inputs}")
        self._fs.mkdirs(self._path_class(f"{self.path}/{mark}"))

    @staticmethod
    def mark(inputs: tuple[str, ...]) -> str:
        """Name of the empty folder that says which inputs a run has."""
        return f"_inputs-{sha256(repr(inputs).encode()).hexdigest()[:16]}"

    def _complete(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_class(f"{path}/_SUCCESS")))

    def done(self, name: str) -> str | None:
        """Path of a complete output of stage ``name``, if any."""
        candidates = [f"{self.path}/{name}"]
        matches = self._fs.globStatus(self._path_class(f"{self.path}/{name}.retry-*")) or []
        candidates += sorted(str(status.getPath()) for status in matches)
        return next((c for c in candidates if self._complete(c)), None)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write stage ``name`` unless it is complete; return its table."""
        found = self.done(name)
        if found is None:
            found = f"{self.path}/{name}"
            if self._fs.exists(self._path_class(found)):
                found = f"{found}.retry-{uuid.uuid4().hex[:8]}"
            df.write.parquet(found)
        return self.spark.read.parquet(found)

    def read(self, name: str) -> DataFrame | None:
        found = self.done(name)
        return None if found is None else self.spark.read.parquet(found)
