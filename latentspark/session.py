"""Where jobs keep state: the shared checkpoint folder the cluster names.

Every persisted intermediate (checkpointed tables, per-iteration factor tables, ingest
registries) lives under ``spark.checkpoint.dir`` so that it survives the loss of any
executor. The library never creates a session and never chooses that folder itself.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for a named piece of job state."""
    return "/".join([checkpoint_root(spark), "latentspark", *parts])


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder."""
    return state_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (sampled range bounds,
    row ids), which a recomputation would not guarantee.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files below ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        found.append(str(files.next().getPath().toString()))
    return found


def write_json_record(spark: SparkSession, path: str, record: dict) -> bool:
    """Write one small JSON record as a file, atomically: a temporary name, then a rename.

    Returns False when a record already exists at ``path`` (another attempt committed the
    same step first); the temporary file this call made is then removed again. Used for
    per-iteration bookkeeping, where a Spark job per record would cost more than it is worth.
    """
    jvm = spark._jvm
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(final) and fs.rename(tmp, final):
        return True
    fs.delete(tmp, False)
    if fs.exists(final):
        return False
    raise OSError(f"could not commit {path}")


def read_json_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The JSON records under ``folder`` as a DataFrame with the given schema."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(folder)
