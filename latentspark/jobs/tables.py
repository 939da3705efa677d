"""Loading the warehouse tables the jobs read, and naming model folders."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from latentspark.session import state_path


def table_path(data_dir: str, name: str) -> str:
    """Path of one warehouse table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of the warehouse folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file under ``path``: changes when the data does."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def model_dir(spark: SparkSession, data_dir: str, tables: list[str], name: str, **params) -> str:
    """A stable state folder for one model: the same data and parameters give the same
    folder, so a rerun resumes or reuses the stored run instead of training again."""
    ident = json.dumps({"data": [_fingerprint(spark, table_path(data_dir, t)) for t in tables],
                        "params": params}, sort_keys=True, default=str)
    digest = hashlib.sha256(ident.encode()).hexdigest()[:16]
    return state_path(spark, "models", f"{name}-{digest}")
