"""Versioned table storage.

Parquet has no transactions, and overwriting the path being read deletes
the input before the job fails.  Every load therefore writes a **new**
version folder; Spark's commit protocol marks a complete write with a
``_SUCCESS`` file, and readers only ever open complete versions.  Several
tables are published together by writing one small manifest file last,
atomically (write to a temporary name, then rename).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from stellate.operators.merge import PLACED, number_rows


class TableStore:
    """Immutable table versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._own: set[tuple[str, int]] = set()  # versions that this object has written

    # -- paths ----------------------------------------------------------
    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def is_complete(self, name: str, version: int) -> bool:
        return self._exists(self.version_path(name, version) + "/_SUCCESS")

    def versions(self, name: str) -> list[int]:
        """All version numbers that have a folder, complete or not."""
        folder = f"{self.root}/{name}"
        if not self._exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(self._Path(folder)):
            leaf = status.getPath().getName()
            if leaf.startswith("v") and leaf[1:].isdigit():
                out.append(int(leaf[1:]))
        return sorted(out)

    def complete_versions(self, name: str) -> list[int]:
        return [v for v in self.versions(name) if self.is_complete(name, v)]

    def next_version(self, name: str) -> int:
        taken = self.versions(name)
        return (taken[-1] + 1) if taken else 1

    # -- writes ---------------------------------------------------------
    def write(self, df: DataFrame, name: str, version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        Writing to a version folder that already exists is refused, so a
        table is never overwritten while something may be reading it.
        """
        version = self.next_version(name) if version is None else version
        path = self.version_path(name, version)
        if self._exists(path):
            raise FileExistsError(f"table version already exists: {path}")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._own.add((name, version))
        return version

    def remove(self, name: str, version: int) -> bool:
        """Delete a version that this object has written itself; others stay, and the result is false."""
        if (name, version) not in self._own:
            return False
        self._own.remove((name, version))
        return self._fs.delete(self._Path(self.version_path(name, version)), True)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A complete version (the latest complete one by default).

        A table that ``place_rows`` has put in order is written once, without ids; its rows get them here.
        """
        if version is None:
            done = self.complete_versions(name)
            if not done:
                raise FileNotFoundError(f"no complete version of {name}")
            version = done[-1]
        elif not self.is_complete(name, version):
            raise FileNotFoundError(f"version {version} of {name} is incomplete")
        table = self.spark.read.parquet(self.version_path(name, version))
        return number_rows(table) if set(PLACED) <= set(table.columns) else table

    # -- manifests ------------------------------------------------------
    def _write_text(self, path: str, text: str) -> None:
        tmp = self._Path(path + ".tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise OSError(f"could not publish {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def publish(self, manifest: str, tables: dict) -> int:
        """Atomically point readers at a set of complete table versions.

        Entries whose name starts with ``_`` are progress markers (for
        example the epochs a stream has applied) stored with the set.
        """
        for name, version in tables.items():
            if name.startswith("_"):
                continue  # progress markers, not table versions
            if not self.is_complete(name, version):
                raise RuntimeError(f"cannot publish incomplete {name} v{version}")
        folder = f"{self.root}/_manifests/{manifest}"
        taken = []
        if self._exists(folder):
            for status in self._fs.listStatus(self._Path(folder)):
                leaf = status.getPath().getName()
                if leaf.endswith(".json") and leaf[:-5].isdigit():
                    taken.append(int(leaf[:-5]))
        number = (max(taken) + 1) if taken else 1
        self._write_text(f"{folder}/{number:06d}.json", json.dumps(tables, sort_keys=True))
        return number

    def published(self, manifest: str) -> dict[str, int] | None:
        """The latest published set of table versions, if any."""
        folder = f"{self.root}/_manifests/{manifest}"
        if not self._exists(folder):
            return None
        numbers = []
        for status in self._fs.listStatus(self._Path(folder)):
            leaf = status.getPath().getName()
            if leaf.endswith(".json") and leaf[:-5].isdigit():
                numbers.append(int(leaf[:-5]))
        if not numbers:
            return None
        return json.loads(self._read_text(f"{folder}/{max(numbers):06d}.json"))

    def read_published(self, manifest: str, name: str) -> DataFrame:
        tables = self.published(manifest)
        if not tables or name not in tables:
            raise FileNotFoundError(f"{name} is not published in {manifest}")
        return self.read(name, tables[name])
