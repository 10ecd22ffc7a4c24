"""Read and write individual files on shared storage, addressed by path or URI."""

import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import cache, lru_cache
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# File systems where uploads are already atomic and a move is implemented as a copy.
OBJECT_STORES = ("s3", "gcs")


class Folder:
    """A folder with atomic file writes.

    Each file is written under a unique name in ``staging`` and then moved into place, so neither
    executor loss nor duplicate task attempts can leave a partially written file.
    """

    def __init__(self, location: str, staging: str | None = None):
        self.filesystem, self.root = _resolve_filesystem(location)
        self.is_mounted = isinstance(self.filesystem, pyarrow.fs.LocalFileSystem)
        self._staging = (
            _resolve_filesystem(staging)[1] if staging else f"{self.root}/_staging"
        )
        self._make_folder = lru_cache(maxsize=4096)(self.filesystem.create_dir)

    def exists(self, name: str) -> bool:
        file_info = self.filesystem.get_file_info(f"{self.root}/{name}")
        return file_info.type != pyarrow.fs.FileType.NotFound

    def names(self) -> list[str]:
        """List entry names non-recursively. Return an empty list if the folder does not exist."""
        selector = pyarrow.fs.FileSelector(self.root, allow_not_found=True)
        return [entry.base_name for entry in self.filesystem.get_file_info(selector)]

    def pages(self, subfolder: str, size: int) -> Iterator[list[pyarrow.fs.FileInfo]]:
        """Yield a non-recursive listing of a subfolder in pages of up to ``size`` entries.

        Mounted folders are listed lazily, and their entries omit the metadata from ``details``.
        """
        path = f"{self.root}/{subfolder}"
        if self.is_mounted:
            file_types = pyarrow.fs.FileType.File, pyarrow.fs.FileType.Directory
            entries = (
                pyarrow.fs.FileInfo(e.path, file_types[e.is_dir()])
                for e in os.scandir(path)
            )
        else:
            entries = iter(self.filesystem.get_file_info(pyarrow.fs.FileSelector(path)))
        while page := list(islice(entries, size)):
            yield page

    def details(self, names: list[str]) -> list[pyarrow.fs.FileInfo]:
        """Return each file's metadata, including size and modification time."""
        return self.filesystem.get_file_info([f"{self.root}/{name}" for name in names])

    def read(self, name: str) -> bytes:
        with self.filesystem.open_input_stream(
            f"{self.root}/{name}", compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        target_path = f"{self.root}/{name}"
        if self.filesystem.type_name in OBJECT_STORES:
            self._put(target_path, content)
            return
        temp_path = f"{self._staging}/{uuid.uuid4().hex}"
        self._make_folder(self._staging)
        self._make_folder(target_path.rpartition("/")[0])
        self._put(temp_path, content)
        self.filesystem.move(temp_path, target_path)

    def copy(self, name: str, source: "Folder", source_name: str) -> None:
        """Copy a file within the same file system. The copy gets a new modification time."""
        source_path = f"{source.root}/{source_name}"
        target_path = f"{self.root}/{name}"
        if self.filesystem.type_name in OBJECT_STORES:
            self.filesystem.copy_file(source_path, target_path)
            return
        temp_path = f"{self._staging}/{uuid.uuid4().hex}"
        self._make_folder(self._staging)
        self._make_folder(target_path.rpartition("/")[0])
        self.filesystem.copy_file(source_path, temp_path)
        self.filesystem.move(temp_path, target_path)

    def share(self, name: str, source: "Folder") -> None:
        """Hard-link a file from a folder on the same file system, falling back to a copy."""
        source_path = f"{source.root}/{name}"
        target_path = f"{self.root}/{name}"
        if self.filesystem.type_name in OBJECT_STORES:
            self.filesystem.copy_file(source_path, target_path)
            return
        if self.is_mounted:
            self._make_folder(target_path.rpartition("/")[0])
            with suppress(OSError):
                return os.link(source_path, target_path)
        self.write(name, source.read(name))

    def is_link(self, name: str) -> bool:
        return self.is_mounted and os.path.islink(f"{self.root}/{name}")

    def link(self, name: str, target: str) -> None:
        """Atomically point the symlink ``name`` at ``target``. No-op unless the folder is mounted."""
        link_path = f"{self.root}/{name}"
        temp_path = f"{self._staging}/{uuid.uuid4().hex}"
        if self.is_mounted and not (
            self.is_link(name) and os.readlink(link_path) == target
        ):
            self._make_folder(self._staging)
            os.symlink(target, temp_path)
            os.replace(temp_path, link_path)

    def read_table(self, name: str) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self.read(name))).read()

    def write_table(self, name: str, table: pa.Table) -> None:
        """Write a small (model-sized) table as one Parquet file, avoiding Spark job overhead."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write(name, buffer.getvalue())

    def _put(self, path: str, content: bytes) -> None:
        with self.filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)


class UniqueFolder(Folder):
    """A uniquely named folder created under ``parent``. The only folder type that can be deleted."""

    def __init__(self, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent}/{self.name}"
        super().__init__(self.location)
        self.filesystem.create_dir(self.root)

    def discard(self) -> None:
        self.filesystem.delete_dir(self.root)


def extract_path(location: str) -> str:
    """Return everything after the URI authority as a literal path, as Hadoop does."""
    scheme, authority, *_ = urlsplit(location)
    return (
        location[len(scheme) + 1 :].removeprefix(f"//{authority}")
        if scheme
        else location
    )


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    (scheme, authority, *_), path = urlsplit(location), extract_path(location)
    if scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), path.rstrip("/")
    filesystem, base_path = _connect(
        ARROW_SCHEMES.get(scheme, scheme), authority or "default"
    )
    return filesystem, (base_path.rstrip("/") + path).rstrip("/")


@cache
def _connect(scheme: str, authority: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
