"""Parquet tables with atomic, manifest-based commits.

Overwriting a Parquet folder loses data if the job fails midway, and retrying an append duplicates
rows. Instead, each change writes only new data files, then commits a small manifest listing the
active files. Readers see the previous snapshot until that manifest exists.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siptally.sources.files import Storage

Transform = Callable[[DataFrame], DataFrame]

# Appends compact files smaller than SMALL_FILE_BYTES every COMPACT_EVERY versions.
SMALL_FILE_BYTES = 32 << 20
COMPACT_EVERY = 64


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically write ``df`` to a new Parquet folder and read it back."""
    spark = df.sparkSession
    with Storage(spark, folder).publishing(folder) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    files: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


class StoredTable:
    """A versioned table in ``folder`` that supports a single writer and concurrent readers.

    Writes accept an optional ``change`` ID, such as a load or micro-batch ID. IDs that are already
    committed are skipped, which makes replays idempotent. The table retains all change IDs, or
    only the most recent ``memory`` IDs if that limit is set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, memory: int | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._memory = memory
        self._storage = Storage(spark, folder)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by later commits."""
        return self._scan(self._manifest().files)

    def has_applied(self, change: str) -> bool:
        """Return whether this change ID has been committed."""
        return change in self._manifest().changes

    def append(self, df: DataFrame, change: str | None = None) -> None:
        """Append ``df`` as new files, periodically compacting small files."""
        manifest = self._manifest()
        if change in manifest.changes:
            return
        self._commit(manifest, df, manifest.files, change)
        if (manifest.version + 1) % COMPACT_EVERY == 0:
            self.compact()

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files smaller than ``small_bytes`` into files of about twice that size or more.

        This keeps the file count proportional to data volume rather than to the number of batches.
        """
        manifest = self._manifest()
        file_sizes = {
            file: self._storage.size(f"{self._folder}/{file}")
            for file in manifest.files
        }
        small_files = [file for file, size in file_sizes.items() if size < small_bytes]
        if len(small_files) > 1:
            num_partitions = max(
                1, sum(file_sizes[file] for file in small_files) // (2 * small_bytes)
            )
            large_files = sorted(file_sizes.keys() - small_files)
            self._commit(
                manifest,
                self._scan(small_files).coalesce(num_partitions),
                large_files,
                None,
            )

    def rewrite(
        self,
        transform: Transform,
        change: str | None = None,
        affected: Transform | None = None,
    ) -> None:
        """Replace the existing rows with the result of applying ``transform`` to them.

        ``affected`` optionally selects the rows affected by the change. Only files containing
        those rows are passed to ``transform``; all other files are left unchanged.
        """
        manifest = self._manifest()
        if change in manifest.changes:
            return
        affected_files = manifest.files
        if affected is not None and affected_files:
            affected_files = self._files_holding(affected, affected_files)
        retained_files = sorted(set(manifest.files) - set(affected_files))
        self._commit(
            manifest, transform(self._scan(affected_files)), retained_files, change
        )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], change: str | None = None
    ) -> None:
        """Insert or replace rows by ``keys``, which must be unique in ``updates_df``."""

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            values = F.struct(
                *(column for column in existing_df.columns if column not in keys)
            )
            combined_df = existing_df.selectExpr("*", "0 AS _new").unionByName(
                updates_df.selectExpr("*", "1 _new")
            )
            latest_df = combined_df.groupBy(*keys).agg(
                F.max_by(values, "_new").alias("_values")
            )
            return latest_df.select(*keys, "_values.*")

        self.rewrite(merge_updates, change)

    def unused_files(self) -> list[str]:
        """List unreferenced files from old versions and failed writes for a retention job to purge.

        The table never deletes these files itself. Call this only when no write is in progress.
        """
        data_path = f"{self._folder}/data"
        write_ids = (
            self._storage.names(data_path) if self._storage.exists(data_path) else []
        )
        files = {
            file
            for write_id in write_ids
            for file in self._files_in(f"data/{write_id}")
        }
        return [
            f"{self._folder}/{file}"
            for file in sorted(files - set(self._manifest().files))
        ]

    def _path_of(self, version: int) -> str:
        return f"{self._folder}/manifests/{version:012d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._storage.exists(self._path_of(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return _Manifest()
        return _Manifest(
            **json.loads(self._storage.read_text(self._path_of(latest_version)))
        )

    def _scan(self, files: list[str]) -> DataFrame:
        paths = [f"{self._folder}/{file}" for file in files]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _files_in(self, subfolder: str) -> list[str]:
        return [
            f"{subfolder}/{name}"
            for name in self._storage.names(f"{self._folder}/{subfolder}")
        ]

    def _files_holding(self, affected: Transform, files: list[str]) -> list[str]:
        df = self._scan(files).selectExpr("*", "_metadata.file_name AS _file")
        affected_names = {
            name for (name,) in affected(df).select("_file").distinct().collect()
        }
        return [file for file in files if posixpath.basename(file) in affected_names]

    def _commit(
        self,
        base_manifest: _Manifest,
        df: DataFrame,
        retained_files: list[str],
        change: str | None,
    ) -> None:
        subfolder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        conformed_df = df.to(self._schema).observe(
            observation, F.expr("count(*) AS rows")
        )
        conformed_df.write.parquet(f"{self._folder}/{subfolder}")
        changes = base_manifest.changes + ([] if change is None else [change])
        manifest = _Manifest(
            version=base_manifest.version + 1,
            files=retained_files
            + (self._files_in(subfolder) if observation.get["rows"] else []),
            changes=list(deque(changes, maxlen=self._memory)),
        )
        self._storage.write_text(
            self._path_of(manifest.version), json.dumps(asdict(manifest))
        )
