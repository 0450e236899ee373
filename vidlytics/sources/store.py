"""A folder of versioned Parquet tables for jobs that replace what they read.

Plain Parquet has no ``MERGE``, and a job must not overwrite the files it is
reading. Each write therefore goes to a new version folder ``v000001``,
``v000002``... of the table; Spark marks a finished write with ``_SUCCESS``,
and readers take the highest finished version. A crashed write leaves an
unfinished folder that readers skip. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidlytics.schemas import TABLES


class TableStore:
    """Versioned tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v") and n[1:].isdigit():
                ok, _ = self._fs(f"{self.root}/{name}/{n}/_SUCCESS")
                if fs.exists(ok):
                    out.append(int(n[1:]))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def create(self, name: str) -> DataFrame:
        """The table ``name``, created empty with its declared schema if it is absent."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], TABLES[name]))
        return self.read(name)

    def current_path(self, name: str) -> str:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no finished version under {self.root}")
        return f"{self.root}/{name}/v{versions[-1]:06d}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current_path(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps start from the written files,
        so a lost executor never recomputes the job that produced them.
        """
        versions = self._versions(name)
        _, fs = self._fs(f"{self.root}/{name}")
        nxt = (versions[-1] + 1) if versions else 1
        # Skip folders left by unfinished writes.
        while fs.exists(self._fs(f"{self.root}/{name}/v{nxt:06d}")[0]):
            nxt += 1
        path = f"{self.root}/{name}/v{nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(name, df.schema)
