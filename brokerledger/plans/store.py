"""Where jobs keep their tables.

Tables are Parquet folders under the shared folder the session names in
``spark.checkpoint.dir``. Each run takes a new folder, so nothing is
overwritten or removed that another run made. A written table also cuts the
lineage of the plan that produced it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brokerledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. A session in local mode with no
    such setting gets a new temporary folder, since its executors share the
    machine; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="brokerledger-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_dir(spark)}/brokerledger/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` to the end; an interrupted write leaves no mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


class LedgerTable:
    """A ledger stored as base Parquet data plus appended load folders.

    Loads never rewrite stored rows: each load writes its new rows to
    ``<appends>/load_id=<id>``. Writing a load again under the same id
    replaces only that folder, so a restart after a failed run adds each row
    once. The appends folder is partitioned, so reading it back needs no
    listing of the base data.
    """

    def __init__(self, spark: SparkSession, base_paths: list[str], appends_dir: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.appends_dir = appends_dir.rstrip("/")

    def _appends(self) -> DataFrame | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.appends_dir)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("load_id", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.appends_dir)

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """The ledger rows; ``exclude_load`` leaves out one load's folder."""
        parts = [self.spark.read.schema(LEDGER_SCHEMA).parquet(p).select(*LEDGER_COLUMNS) for p in self.base_paths]
        appends = self._appends()
        if appends is not None:
            if exclude_load is not None:
                appends = appends.where(appends["load_id"] != str(exclude_load))
            parts.append(appends.select(*LEDGER_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def loads(self) -> set[str]:
        """The ids of all loads that were written to the end."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.appends_dir)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return {n.removeprefix("load_id=") for n in names if n.startswith("load_id=") and is_complete(self.spark, f"{self.appends_dir}/{n}")}

    def read_loads(self, load_ids: set[str]) -> DataFrame:
        """The rows that these loads added."""
        appends = self._appends()
        return appends.where(appends["load_id"].isin(*load_ids)).select(*LEDGER_COLUMNS)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Write one load's new rows, replacing any earlier attempt of the same load."""
        rows.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{self.appends_dir}/load_id={load_id}")
