"""A versioned Parquet table with atomic commits, using the write-audit-publish pattern.

Spark writes each change to a new directory under ``data/``. After an optional audit, a small
manifest in ``versions/`` commits it by listing the paths that now make up the table. Readers use
the latest manifest, so they never see a partial write, and a failed job leaves the table
unchanged. Committed files are never overwritten or deleted.

Sparse updates are stored as patches: Parquet files with only the key and the changed columns,
which are merged on read until the table is compacted.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from posixpath import dirname
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starsift.operators.sizing import estimate_size_bytes
from starsift.schemas import SchemaMismatchError, enforce_schema
from starsift.sources.filesystem import FileSystem, literal, path_of

Transform = Callable[[DataFrame], DataFrame]
Audit = Callable[[DataFrame], None]
Notes = Mapping[str, Any]
# Builds the commit metadata from the number of rows written.
NotesFactory = Callable[[int], Notes]

# An update rewrites whole files, so this bounds the cost of changing a single row.
MAX_ROWS_PER_FILE = 2_000_000

# Above this limit, patches are merged into one so that readers open few directories.
MAX_PATCHES = 32

# Hidden column stored in rewritten files, so that updated rows can be found without a join.
_UPDATED_IN = StructField("updated_in", IntegerType())


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed a version since this table was opened."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` lets a job commit progress metadata atomically with its rows."""

    number: int
    schema: StructType
    paths: list[str]
    notes: Notes = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patch_key: list[str] = field(default_factory=list)
    patched_columns: list[str] = field(default_factory=list)


class VersionedTable:
    """A table that sees the latest version at the time it was opened, plus its own commits.

    A missing table is created with ``schema``, either empty or from the Parquet files at
    ``start_from``, which are referenced in place and never modified.

    Writes accept ``notes`` to merge into the table's metadata, and an ``audit`` callback that
    validates the written rows before they are committed and rejects them by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        start_from: str | None = None,
    ):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.absolute(folder)
        if self._is_published(0):
            self.version = self._load(self._newest_number())
        elif schema is None:
            raise FileNotFoundError(f"No table has been saved in {self.folder}")
        else:
            paths = (
                [FileSystem(spark, start_from).absolute(start_from)]
                if start_from
                else []
            )
            self._publish(Version(0, schema, paths))

    @property
    def notes(self) -> Notes:
        """The metadata that jobs have committed with their changes."""
        return self.version.notes

    def notes_at(self, version: int) -> Notes:
        """Return the commit metadata as of the given version."""
        return self._load(version).notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or an earlier version. Later commits don't affect the DataFrame."""
        snapshot = self.version if version is None else self._load(version)
        return self._rows(snapshot.paths, snapshot).select(*snapshot.schema.names)

    def read_written_since(self, version: int) -> DataFrame:
        """Read the files written after ``version``: the new rows, if all writes were appends."""
        old_paths = set(self._load(version).paths)
        new_paths = [
            path for path in self.version.paths if not {path, dirname(path)} & old_paths
        ]
        return self._rows(new_paths, self.version).select(*self.version.schema.names)

    def read_with_history(self) -> DataFrame:
        """Read all rows with ``updated_in``, the version of their last update (0 if none)."""
        return self._rows(self.version.paths, self.version)

    def sizes(self) -> tuple[int, int]:
        """Return the sizes in bytes of the data files and of the uncompacted patches."""
        current = self.version
        data_df = self._scan(current.paths, current.schema)
        patches_df = self._scan(current.patches, current.schema)
        return estimate_size_bytes(data_df), estimate_size_bytes(patches_df)

    def append(
        self,
        df: DataFrame,
        notes: Notes | NotesFactory | None = None,
        audit: Audit | None = None,
    ) -> int:
        """Append ``df`` and return its row count. Missing columns are filled with null."""
        return self._save(df, self.version, notes, audit)

    def append_missing(self, df: DataFrame) -> int:
        """Append only the rows that aren't already in the table, so that reruns are idempotent.

        Whole rows are compared with a sort-merge anti join. ``subtract`` accepts no join hint, and
        would broadcast the entire existing table on every call.
        """
        if self.version.paths:
            existing_df = self.read()
            join_condition = [
                df[name].eqNullSafe(existing_df[name]) for name in df.columns
            ]
            df = df.join(
                existing_df.hint("merge"), join_condition, "left_anti"
            ).distinct()
        return self.append(df)

    def replace(
        self, df: DataFrame, notes: Notes | None = None, audit: Audit | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        return self._save(df, self._emptied(), notes, audit)

    def patch(
        self, df: DataFrame, key: Sequence[str], notes: Notes | None = None
    ) -> int:
        """Update matching rows with the non-key columns of ``df``, which must be unique by key.

        Unmatched keys are ignored. Only the table's keys are read and only the updates are written;
        their count is returned. All patches must share one schema until the table is compacted.
        """
        current = self.version
        columns = sorted(set(df.columns) - set(key))
        snapshot = replace(current, patch_key=list(key), patched_columns=columns)
        if current.patches and snapshot != current:
            raise SchemaMismatchError(
                f"{self.folder} has patches of other columns; compact it first"
            )
        matched_df = df.join(
            self._scan(current.paths, current.schema), list(key), "left_semi"
        )
        versioned_df = matched_df.withColumn(
            _UPDATED_IN.name, F.lit(current.number + 1)
        )
        written_paths, count = self._write(versioned_df, _patch_schema(snapshot))
        snapshot = replace(snapshot, patches=[*current.patches, *written_paths])
        if len(snapshot.patches) > MAX_PATCHES:
            merged_paths, _ = self._write(
                self._newest_patches(snapshot), _patch_schema(snapshot)
            )
            snapshot = replace(snapshot, patches=merged_paths)
        self._advance(snapshot if count else current, notes)
        return count

    def compact(self) -> int:
        """Rewrite the table, applying patches and merging small files; return the row count."""
        return self._save(
            self.read_with_history(), self._emptied(), None, None, _UPDATED_IN
        )

    def update(
        self,
        select: Transform,
        change: Transform,
        notes: Notes | None = None,
        audit: Audit | None = None,
    ) -> int:
        """Rewrite only the files containing rows matched by ``select``; return the match count.

        ``change`` receives all rows of those files and returns their replacements, each with a
        boolean ``updated`` column. If nothing matches, no rows are written.
        """
        current = self.version
        if not current.paths:
            return 0
        matched_df = select(
            self._rows(
                current.paths, current, F.col("_metadata.file_path").alias("_file")
            )
        )
        matches_by_file = {
            path_of(uri): count
            for uri, count in matched_df.groupBy("_file").count().collect()
        }
        if matches_by_file:
            updated_df = change(self._rows(sorted(matches_by_file), current))
            version = F.when(F.col("updated"), current.number + 1).otherwise(
                F.col(_UPDATED_IN.name)
            )
            versioned_df = updated_df.withColumn(_UPDATED_IN.name, version)
            self._save(
                versioned_df,
                self._without(set(matches_by_file)),
                notes,
                audit,
                _UPDATED_IN,
            )
        else:
            self._advance(current, notes)
        return sum(matches_by_file.values())

    def add_columns(self, fields: Iterable[StructField]) -> list[str]:
        """Add any columns that are missing from the schema and return their names.

        No data is rewritten: the new columns read as null in existing files.
        """
        current = self.version
        new_fields = []
        for column in fields:
            if column.name not in current.schema.names:
                new_fields.append(
                    StructField(column.name, column.dataType, True, column.metadata)
                )
            elif current.schema[column.name].dataType != column.dataType:
                raise SchemaMismatchError(
                    f"{column.name} exists with another type in {self.folder}"
                )
        if new_fields:
            self._advance(
                replace(current, schema=StructType([*current.schema, *new_fields])),
                None,
            )
        return [column.name for column in new_fields]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literal, paths))

    def _rows(
        self, paths: list[str], snapshot: Version, *metadata: Column
    ) -> DataFrame:
        """Read ``paths`` with the snapshot's patches applied, ``updated_in`` and file ``metadata``.

        Once a metadata column is referenced, even if unused, Spark attributes part of the file size
        to it and greatly underestimates the size of the data columns.
        """
        df = self._scan(paths, StructType([*snapshot.schema, _UPDATED_IN]))
        df = df.select("*", *metadata).fillna(0, [_UPDATED_IN.name])
        if not snapshot.patches:
            return df
        columns = [*snapshot.patched_columns, _UPDATED_IN.name]
        patch = F.col("_patch")
        patch_struct = F.struct(*columns).alias("_patch")
        patches_df = self._newest_patches(snapshot).select(
            *snapshot.patch_key, patch_struct
        )
        is_newer = patch[_UPDATED_IN.name] > F.col(_UPDATED_IN.name)
        values = {
            name: F.when(is_newer, patch[name]).otherwise(F.col(name))
            for name in columns
        }
        return (
            df.join(patches_df, snapshot.patch_key, "left")
            .withColumns(values)
            .select(*df.columns)
        )

    def _newest_patches(self, snapshot: Version) -> DataFrame:
        patches_df = self._scan(snapshot.patches, _patch_schema(snapshot))
        if len(snapshot.patches) == 1:
            return patches_df
        latest_patch = F.max_by(F.struct("*"), _UPDATED_IN.name).alias("newest")
        return (
            patches_df.groupBy(*snapshot.patch_key).agg(latest_patch).select("newest.*")
        )

    def _emptied(self) -> Version:
        return Version(self.version.number, self.version.schema, [], self.notes)

    def _without(self, files: set[str]) -> Version:
        """Return the snapshot minus ``files``. Only affected directories are expanded to files."""
        current = self.version
        affected = set(current.paths) & {
            path for file in files for path in _path_prefixes(file)
        }
        listed_files = set(
            map(path_of, self._scan(sorted(affected), current.schema).inputFiles())
        )
        return replace(
            current,
            paths=sorted((set(current.paths) - affected) | (listed_files - files)),
        )

    def _save(
        self,
        df: DataFrame,
        base: Version,
        notes: Notes | NotesFactory | None,
        audit: Audit | None,
        *hidden_fields: StructField,
    ) -> int:
        missing_fields = [
            f for f in base.schema if f.nullable and f.name not in df.columns
        ]
        df = df.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
        written_paths, count = self._write(
            df, StructType([*base.schema, *hidden_fields]), audit
        )
        notes = notes(count) if callable(notes) else notes
        self._advance(replace(base, paths=[*base.paths, *written_paths]), notes)
        return count

    def _write(
        self, df: DataFrame, schema: StructType, audit: Audit | None = None
    ) -> tuple[list[str], int]:
        """Write to an uncommitted directory; return the paths (empty if no rows) and row count."""
        observation = Observation()
        observed_df = enforce_schema(df, schema).observe(
            observation, F.count("*").alias("rows")
        )
        data_dir = self._files.new_folder(
            f"{self.folder}/data", f"{self.version.number + 1:08d}"
        )
        try:
            observed_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
                data_dir.path
            )
            if audit:
                audit(self._scan([data_dir.path], self.version.schema))
        except Exception:
            data_dir.remove()
            raise
        if count := observation.get["rows"]:
            return [data_dir.path], count
        data_dir.remove()
        return [], 0

    def _advance(self, snapshot: Version, notes: Notes | None) -> None:
        if notes or snapshot != self.version:
            merged_notes = {**snapshot.notes, **(notes or {})}
            self._publish(
                replace(snapshot, number=snapshot.number + 1, notes=merged_notes)
            )

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:08d}.json"

    def _is_published(self, number: int) -> bool:
        return self._files.exists(self._version_file(number))

    def _newest_number(self) -> int:
        """Find the latest version by exponential search over the contiguous version numbers.

        This avoids listing the thousands of manifests that a stream can produce.
        """
        latest, step = 0, 1
        while step:
            if self._is_published(latest + step):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _load(self, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        for name in manifest.keys() & {"paths", "patches"}:
            manifest[name] = [
                path if ":/" in path else f"{self.folder}/{path}"
                for path in manifest[name]
            ]
        return Version(
            **manifest
            | {"number": number, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _publish(self, version: Version) -> None:
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        for name in ("paths", "patches"):
            manifest[name] = [
                path.removeprefix(f"{self.folder}/") for path in manifest[name]
            ]
        try:
            self._files.create_text(
                self._version_file(version.number), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.folder} has changed; run the job again"
            ) from exc
        self.version = version


def _patch_schema(snapshot: Version) -> StructType:
    names = [*snapshot.patch_key, *snapshot.patched_columns]
    return StructType([*(snapshot.schema[name] for name in names), _UPDATED_IN])


def _path_prefixes(path: str) -> list[str]:
    parts = path.split("/")
    return ["/".join(parts[: count + 1]) for count in range(len(parts))]
