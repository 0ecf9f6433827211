"""Make a write's files atomically visible to Spark readers, without renaming them.

When a folder has a ``_spark_metadata`` log, as written by Spark's streaming file sink, batch and streaming readers
read only the files it lists. Batch writers do not commit to this log, so this module does it for them.
"""

import json
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from wakeline.files import Files, FileInfo

_FORMAT_VERSION = "v1"
_COMPACT_SUFFIX = ".compact"


def _serialize_entry(file: FileInfo) -> str:
    status = {
        "path": quote(file.location, "/:@="),
        "size": file.size,
        "modificationTime": file.modified_ms,
    }
    return json.dumps(
        status
        | {"isDir": False, "blockReplication": 1, "blockSize": 2**27, "action": "add"}
    )


class Manifest:
    """Tracks the committed files in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = Files(spark, folder)
        self._folder = folder
        self._log = f"{folder}/_spark_metadata"
        self._relist_every = int(
            spark.conf.get("spark.sql.streaming.fileSink.log.compactInterval")
        )
        self._n_commits = 0
        self._entries = []
        self._names = set()

    def create(self) -> None:
        """Create the log if it does not exist, committing any Parquet files already in the folder."""
        self._catch_up()
        if not self._n_commits:
            self._files.make_folder(self._folder)
            self.add(self._folder)

    def add(self, path: str) -> None:
        """Commit all Parquet files under ``path``, making them visible to readers."""
        self._catch_up()
        commit_path = self._commit_path(self._n_commits)
        prior_entries = self._entries if commit_path.endswith(_COMPACT_SUFFIX) else []
        self._files.write_text(
            commit_path,
            "\n".join(
                [
                    _FORMAT_VERSION,
                    *prior_entries,
                    *map(_serialize_entry, self._files.find(path, ".parquet")),
                ]
            ),
        )

    def names(self) -> set[str]:
        """Return the names of the folder's top-level entries that hold committed files."""
        self._catch_up()
        return self._names

    def _commit_path(self, commit_id: int) -> str:
        return f"{self._log}/{commit_id}{_COMPACT_SUFFIX * ((commit_id + 1) % self._relist_every == 0)}"

    def _catch_up(self) -> None:
        if not self._n_commits:
            compaction_ids = [
                int(name.removesuffix(_COMPACT_SUFFIX))
                for name in self._files.names(self._log)
                if _COMPACT_SUFFIX in name
            ]
            self._n_commits, self._relist_every = (
                max(compaction_ids, default=0),
                min(compaction_ids, default=self._relist_every - 1) + 1,
            )
        root = f"{self._files.location(self._folder)}/"
        while self._files.exists(path := self._commit_path(self._n_commits)):
            entries = self._files.read_text(path).split("\n")[1:]
            entries = (
                entries[len(self._entries) :]
                if path.endswith(_COMPACT_SUFFIX)
                else entries
            )
            self._names |= {
                unquote(json.loads(entry)["path"]).removeprefix(root).partition("/")[0]
                for entry in entries
            }
            self._entries += entries
            self._n_commits += 1
