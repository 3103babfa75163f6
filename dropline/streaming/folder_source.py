"""A streaming source that emits every new *version* of the files in a drop folder.

Spark's built-in file source reads a path once and ignores it afterwards, so a file that is
rewritten or appended to in place is never read again.  The replaying route needs each
version, so this source tracks versions itself:

* an offset is the folder's listing, ``{path: [size, mtime_ns]}``;
* a micro-batch covers the files whose (size, mtime) differ between its start and end
  offsets, one input partition per changed file, read on the executors;
* each emitted row has the ``drop_files`` shape, with ``file_id`` derived from
  (path, size, mtime) so a retried batch produces the same ids, plus ``change_kind``:
  CREATE when the path was absent at the batch's start (new, or deleted and created
  again), MODIFY when it was present with another size or time.

Limits, inherent to listing-based change capture: the offset grows with the number of files
in the folder (move processed files away); an edit that keeps both size and time is not
seen; a batch that is retried after the file changed again reads the newer bytes.

Register once per session with :func:`register`, then
``spark.readStream.format("dropline_versions").option("path", dir).option("zone", z).load()``.
"""

from __future__ import annotations

import os

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "dropline_versions"
SCHEMA = ("file_id long, zone string, dir_path string, file_name string, is_dir boolean, "
          "size_bytes long, modified_at timestamp, content binary, change_kind string")


def _list(path: str) -> dict[str, list[int]]:
    """Regular files directly in ``path`` (no subfolders) with size and mtime in ns."""
    out = {}
    with os.scandir(path) as it:
        for entry in it:
            if entry.is_file(follow_symlinks=False):
                st = entry.stat(follow_symlinks=False)
                out[entry.path] = [int(st.st_size), int(st.st_mtime_ns)]
    return out


def version_id(path: str, size: int, mtime_ns: int) -> int:
    """A stable signed 64-bit id for one version of one file."""
    import xxhash

    return xxhash.xxh64_intdigest(f"{path}\x00{size}\x00{mtime_ns}".encode()) - (1 << 63)


class _FilePartition(InputPartition):
    def __init__(self, path: str, size: int, mtime_ns: int, kind: str):
        super().__init__(path)
        self.path, self.size, self.mtime_ns, self.kind = path, size, mtime_ns, kind


class VersionStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.dir = options["path"]
        self.zone = options.get("zone", os.path.basename(self.dir.rstrip("/")))
        if not os.path.isdir(self.dir):
            raise NotADirectoryError(f"drop folder is missing or not a folder: {self.dir}")

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        return {"files": _list(self.dir)}

    def partitions(self, start: dict, end: dict):
        before = start.get("files", {})
        changed = []
        for path, (size, mtime) in sorted(end.get("files", {}).items()):
            if before.get(path) != [size, mtime]:
                kind = "MODIFY" if path in before else "CREATE"
                changed.append(_FilePartition(path, size, mtime, kind))
        return changed

    def read(self, partition: _FilePartition):
        import datetime as dt

        try:
            with open(partition.path, "rb") as fh:
                content = fh.read()
        except FileNotFoundError:
            return
        modified = dt.datetime.fromtimestamp(partition.mtime_ns / 1e9, tz=dt.timezone.utc)
        yield (version_id(partition.path, partition.size, partition.mtime_ns), self.zone, self.dir,
               os.path.basename(partition.path), False, len(content), modified, content, partition.kind)

    def commit(self, end: dict) -> None:
        return None


class VersionSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return VersionStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(VersionSource)

