"""Atomic publishing of directory trees.

Each publish creates a new generation: a complete tree in its own folder, plus a report. A small
pointer file identifies the current generation, so replacing that file is an atomic commit.
Published files are never modified, moved or deleted, so readers of an older generation can finish.

On a mounted file system, the tree's unversioned path is a symlink to the current generation, and
unchanged files are shared between generations. On other storage, unchanged files are copied by the
store, and ``resolve_published_location`` locates the current tree.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from twinsight.storage import Folder, UniqueFolder

log = logging.getLogger(__name__)

GENERATIONS_DIR = "generations"


class PublishedTree:
    """A versioned directory tree published as ``name`` in a job's output folder."""

    def __init__(self, folder: str, name: str):
        self.folder = folder
        self.name = name
        self._job = Folder(folder)

    @property
    def location(self) -> str | None:
        """The location of the current generation, or None before the first commit."""
        return self._in_force("tree")

    @property
    def report(self) -> str | None:
        """The location of the current generation's report."""
        return self._in_force("report")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging folder for a new generation, deleting it on exit unless committed."""
        if self._job.exists(self.name) and not (
            self.location and self._job.is_link(self.name)
        ):
            raise FileExistsError(
                f"{self.folder}/{self.name} is in the way of a published tree"
            )
        draft = UniqueFolder(f"{self.folder}/{GENERATIONS_DIR}", self.name)
        try:
            draft.filesystem.create_dir(f"{draft.root}/{self.name}")
            yield draft.location
        finally:
            if self.location != f"{draft.location}/{self.name}":
                _discard_draft(draft)

    def commit(self, tree_path: str, report_path: str) -> None:
        """Make a completed tree and report under this folder the current generation. Idempotent."""
        paths = {"tree": tree_path, "report": report_path}
        paths = {
            artifact: path.removeprefix(f"{self.folder}/")
            for artifact, path in paths.items()
        }
        self._job.write(f"{self.name}.json", json.dumps(paths).encode())
        self._job.link(self.name, paths["tree"])

    def _in_force(self, artifact: str) -> str | None:
        if not (
            self._job.exists(f"{self.name}.json") and self._job.exists(GENERATIONS_DIR)
        ):
            return None
        return (
            f"{self.folder}/{json.loads(self._job.read(f'{self.name}.json'))[artifact]}"
        )


def resolve_published_location(root: str) -> str:
    """Return the current generation's location if ``root`` is a published tree, else ``root``."""
    folder, _, name = root.rstrip("/").rpartition("/")
    has_parent = name and not folder.endswith((":", "/"))
    return (has_parent and PublishedTree(folder, name).location) or root


def _discard_draft(draft: UniqueFolder) -> None:
    """Delete an uncommitted draft on a best-effort basis.

    Tasks of the failed job may still be writing, and cleanup errors must not mask the root cause.
    """
    try:
        draft.discard()
    except OSError as error:
        log.warning("could not remove the unfinished %s: %s", draft.location, error)
