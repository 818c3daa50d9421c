"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Names of the directories created and published by this process, keyed by parent path.
_published_folders: defaultdict[str, set[str]] = defaultdict(set)


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def make(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self, pattern: str = "[!_.]*") -> list[str]:
        """Return the sorted entry names matching a glob (by default, all non-hidden entries)."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str = "[!_.]*") -> int:
        """Count the entries matching a glob."""
        return len(self._entries(pattern))

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        with closing(self._files.open((self / name)._location)) as file:
            return file.readAllBytes().decode()

    def _entries(self, pattern: str) -> Sequence:
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            self._files.listStatus(self._location, glob_filter) if self.exists() else []
        )


class OwnedFolder(Folder):
    """A new directory owned by this process. Only owned directories can be moved or deleted.

    Its name is ``prefix`` plus a random suffix. A leading underscore hides it from readers of the
    parent directory.
    """

    def __init__(self, parent: Folder, prefix: str = "_staged"):
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._parent = parent
        self.make()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file in this directory, overwriting any existing file."""
        with closing(self._files.create((self / name)._location, True)) as file:
            file.write(text.encode())

    def publish(self, name: str) -> None:
        """Publish the contents atomically by renaming the directory to ``name``."""
        target = self._parent / name
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"could not publish {target.path}; is another job writing this table?"
            )
        self._location, self.path = target._location, target.path
        parent, _, name = self.path.rpartition("/")
        _published_folders[parent].add(name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        _remove_folder(self)

    def remove_at_exit(self) -> None:
        """Delete the directory recursively when the application exits."""
        self._files.deleteOnExit(self._location)


class PublishedFolder(Folder):
    """An :class:`OwnedFolder` that this process published earlier and can therefore modify."""

    def __init__(self, parent: Folder, name: str):
        if name not in _published_folders.get(parent.path, ()):
            raise PermissionError(f"this process did not write {parent.path}/{name}")
        super().__init__(parent._spark, f"{parent.path}/{name}")

    @classmethod
    def all_in(cls, parent: Folder) -> list[PublishedFolder]:
        """List the directories this process published directly under ``parent``, sorted by name."""
        return [
            cls(parent, name)
            for name in sorted(_published_folders.get(parent.path, ()))
        ]

    def remove(self) -> None:
        """Delete the directory recursively."""
        _remove_folder(self)

    def remove_file(self, name: str) -> None:
        """Delete a file from this directory if it exists."""
        self._files.delete((self / name)._location, False)

    def replace_file(
        self, name: str, staging_dir: OwnedFolder, staged_name: str
    ) -> None:
        """Atomically replace the file ``name`` with a file from ``staging_dir``."""
        source = (staging_dir / staged_name)._location
        target = (self / name)._location
        # Local files have a sidecar checksum file, which would not match the new content.
        self.remove_file(f".{name}.crc")
        if not self._files.rename(source, target):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            overwrite = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            overwrite[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                target.toUri(), self._files.getConf()
            )
            context.rename(source, target, overwrite)


def _remove_folder(folder: OwnedFolder | PublishedFolder) -> None:
    folder._files.delete(folder._location, True)
    parent, _, name = folder.path.rpartition("/")
    _published_folders.get(parent, set()).discard(name)
