"""A log of commits in a folder, by which several writers agree on one order of events.

Entries are numbered from 1 without gaps. Each is written whole or not at all, and of two
writers that try for the same number one gets it and the other is told. Entries are
small; lists that grow with the data belong into files which an entry names.

How a file can be created just once depends on the storage. Local files are linked into
place; stores that create objects in one step are asked to refuse existing ones; elsewhere
a finished file is renamed, which fails if the name is taken. Everything goes through
the Hadoop file systems of the session, so every path that Spark can write will do.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Storage that creates an object in one step, but can't rename one safely.
OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs", "oss", "cosn", "obs"}


class CommitLog:
    """The entries of one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.scheme = self._files.getUri().getScheme()

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def entries(self, after: int = 0) -> dict[int, dict]:
        """Entries with a number above ``after``, in order."""
        if not self._files.exists(self._folder):
            return {}
        names = (str(status.getPath().getName()) for status in self._files.listStatus(self._folder))
        numbers = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        return {n: json.loads(self._read(n)) for n in numbers if n > after}

    def _read(self, number: int) -> str:
        source = self._files.open(self._path(f"{number:012}.json"))
        reader = self._jvm.java.util.Scanner(source, "UTF-8").useDelimiter("\\A")
        try:
            return reader.next()
        finally:
            reader.close()

    def add(self, number: int, entry: dict) -> bool:
        """Write entry ``number`` unless there is one; tells whether it was written."""
        text = json.dumps(entry)
        final = self._path(f"{number:012}.json")
        if self._files.exists(final):
            return False
        write = self._create_once if self.scheme in OBJECT_STORES else self._put_in_place
        # A writer that is told of a failure may have succeeded in an attempt before.
        return write(final, bytearray(text.encode())) or self._read(number) == text

    def _put_in_place(self, final, content: bytearray) -> bool:
        draft = self._path(f".{final.getName()}-{uuid.uuid4().hex}")
        self._write(self._files.create(draft, False), content)
        try:
            if self.scheme != "file":
                return self._files.rename(draft, final)
            os.link(draft.toUri().getPath(), final.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(draft, False)  # gone already where it was renamed

    def _create_once(self, final, content: bytearray) -> bool:
        try:
            builder = self._files.createFile(final).overwrite(False).recursive()
            # Where the store knows this option, it compares once more when the object is complete.
            self._write(builder.opt("fs.option.create.conditional.overwrite", True).build(), content)
            return True
        except Py4JJavaError:
            if self._files.exists(final):
                return False
            raise

    @staticmethod
    def _write(out, content: bytearray) -> None:
        out.write(content)
        out.close()
