"""Directory access on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

type PathLike = str | os.PathLike


@dataclass(frozen=True)
class Folder:
    """A path bound to a SparkSession. No method overwrites or deletes existing data."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: PathLike) -> Folder:
        return cls(spark, os.fspath(path))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def inventory(self) -> dict[str, int]:
        """Recursively list file sizes by relative path, excluding checksum and marker files."""
        fs, path = self.hadoop()
        sizes = {}
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory():
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).inventory().items()
                }
            elif not name.startswith((".", "_")):
                sizes[name] = status.getLen()
        return sizes

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder as a new Parquet table and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read_table(self, schema: dict | None = None) -> DataFrame:
        """Read this folder's Parquet table. Pass ``schema`` as a JSON dict to skip schema inference."""
        reader = (
            self.spark.read.schema(StructType.fromJson(schema))
            if schema
            else self.spark.read
        )
        return reader.parquet(self.path)

    def write_json(self, name: str, content: object) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        fs, temp_path = (self / f".{name}.{uuid.uuid4().hex}").hadoop()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        _, target_path = (self / name).hadoop()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"cannot create {name} in {self.path}")

    def read_json(self, name: str) -> dict:
        fs, path = (self / name).hadoop()
        if not fs.exists(path):
            raise FileNotFoundError(f"there is no {name} in {self.path}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
