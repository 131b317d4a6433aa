"""Session helpers: time zone, shared work folder and lineage cuts.

Jobs that write intermediate tables or cut lineage use the shared folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; a
folder is only chosen here when the setting is absent (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every timestamp in the library is a UTC instant."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    ``spark.checkpoint.dir`` when set. Without it a cluster raises
    ``ValueError``, and a local run takes a folder under the SQL warehouse, which
    is registered as the checkpoint folder so that ``DataFrame.checkpoint`` works
    too.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        base = configured
    else:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        base = warehouse.rstrip("/") + "/_barforge_checkpoints"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/barforge/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Functions used in ``mapInPandas`` / ``applyInPandas`` are then pickled with
    their code, so executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
