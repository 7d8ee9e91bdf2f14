"""Shared storage for intermediate results, and small-file I/O on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallygrove-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tallygrove/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context, unless it is already persisted.

    Spark recomputes the cached partitions of a lost executor.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable, *arguments: Iterable
) -> list:
    """Run independent Spark actions concurrently, passing arguments as ``map`` does."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap each call separately so it gets its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*arguments, strict=True)
        ]
        return [future.result() for future in futures]


class FileSystemClient:
    """Client for directories and small text files on the Hadoop file system of a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def resolved(self, path: str) -> str:
        """Resolve a path through the mount table. Return globs and missing paths unchanged."""
        return (
            self._system.resolvePath(self._path(path)).toString()
            if self.exists(path)
            else path
        )

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return [status.getPath().getName() for status in self._system.listStatus(path)]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. The path must not already exist."""
        target = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"another writer has created {path}")

    def move(self, source: str, target: str) -> None:
        """Move a directory. The target must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"another writer has created {target}")

    def new_folder(self, parent: str) -> str:
        """Return a unique path under ``parent`` and record it as owned by this client."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def remove_own(self, unused_paths: set[str]) -> None:
        """Delete each unused path only if this client owns it or its parent directory."""
        for path in unused_paths:
            if path in self._own or path.rpartition("/")[0] in self._own:
                self._system.delete(self._path(path), True)
        self._own -= unused_paths
