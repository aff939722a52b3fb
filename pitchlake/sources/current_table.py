"""A stored table that holds one row per key, replaced version by version.

The rows lie in parts, one per snapshot file and hash bucket of the key. A
merge writes anew only the parts whose rows it changes, in a new folder, and
then adds a small manifest that names the folder of every part. Readers follow
the newest manifest, so while a merge runs they see the old version, and after
it the new one. A merge that fails leaves no manifest and thereby no trace in
the table.

Folders that only earlier versions use stay, for readers that still follow
them; ``superseded_folders`` lists those that a clean-up may delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake.operators.dedup import current_rows, with_year
from pitchlake.presets import KEY, VERSION_COLUMN

PREVIOUS = "previous"


@dataclass(frozen=True)
class TableVersion:
    number: int
    buckets: int
    schema: StructType
    folders: dict[str, str]  #: part -> folder below the table's path


class CurrentTable:
    """The current rows of ``key`` stored at ``path``, with every column merged so far and ``year``.

    ``buckets`` is fixed by the first merge. Each part should hold a few
    gigabytes, so that a late correction rewrites little. One writer at a time
    is assumed; a second one fails instead of losing rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = KEY, version: str = VERSION_COLUMN,
        file_column: str = "source_file", buckets: int = 16,
    ):
        self.spark, self.path, self.key, self.version_column = spark, path.rstrip("/"), list(key), version
        self.file_column, self.buckets = file_column, buckets
        self._loaded: dict[int, TableVersion] = {}

    # -------------------------------------------------------------- reading

    def read(self, number: int | None = None) -> DataFrame:
        """All rows of the newest version, or of version ``number``."""
        found = self.newest() if number is None else self._load(number)
        if found is None:
            raise ValueError(f"no table is stored at {self.path}")
        return self._rows(found, found.folders)

    def newest(self, below: int | None = None) -> TableVersion | None:
        """The newest stored version, or the newest with a number under ``below``."""
        numbers = [n for n in self._numbers() if below is None or n < below]
        return self._load(max(numbers)) if numbers else None

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """Folders of replaced parts that none of the newest ``keep`` versions reads."""
        versions = [self._load(n) for n in sorted(self._numbers())]
        used = {f for v in versions[-keep:] for f in v.folders.values()}
        return sorted({f"{self.path}/{f}" for v in versions[:-keep] for f in v.folders.values() if f not in used})

    # -------------------------------------------------------------- merging

    def changes(self, updates: DataFrame, number: int | None = None, carry: Sequence[str] = ()) -> DataFrame:
        """The rows of ``updates`` that are new to the table or later than the stored row of their key.

        ``previous`` holds the version column and the columns ``carry`` of the
        row that each replaces, or null. With ``number`` they are compared with
        the table as it was before that version.
        """
        before = self.newest(below=number)
        latest = current_rows(updates, self.key, self.version_column)
        if before is None:
            kept = StructType([f for f in latest.schema if f.name in {self.version_column, *carry}])
            return latest.withColumn(PREVIOUS, F.lit(None).cast(kept))
        stored = self._rows(before, self._parts_of(updates, before.buckets)).select(
            *[F.col(k).alias(f"_stored_{k}") for k in self.key],
            F.struct(self.version_column, *[c for c in carry if c != self.version_column]).alias(PREVIOUS),
        )
        same_key = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in self.key]
        new, old = F.col(self.version_column), F.col(f"{PREVIOUS}.{self.version_column}")
        later = F.coalesce(new > old, old.isNull() & new.isNotNull())
        return latest.join(stored, same_key, "left").filter(F.col(PREVIOUS).isNull() | later).select(*latest.columns, PREVIOUS)

    def merge(self, updates: DataFrame, number: int | None = None, changed: Sequence[str] | None = None) -> TableVersion:
        """Insert the rows of new keys and replace rows that have a later version; return the newest version.

        Merging the same rows again changes nothing. A stream passes its
        batch's id as ``number``: a batch that is repeated after a failure then
        finds its version stored and leaves it. ``changed`` names the parts of the rows that
        ``changes`` found, if the caller knows them already.
        """
        newest = self.newest()
        if newest is not None and number is not None and number <= newest.number:
            if number < newest.number:
                raise ValueError(f"{self.path} already holds version {newest.number}, so {number} can't be merged")
            return newest
        buckets = newest.buckets if newest else self.buckets
        rows = with_year(updates)
        folders: dict[str, str] = {}
        if newest is not None:
            changed = self._parts_of(self.changes(updates), buckets) if changed is None else list(changed)
            if not changed:
                return newest
            folders = dict(newest.folders)
            rows = self._rows(newest, changed).unionByName(
                rows.filter(self._part(buckets).isin(changed)), allowMissingColumns=True
            )
        number = number if number is not None else (newest.number + 1 if newest else 0)
        folder = f"data/{number:08d}-{uuid.uuid4().hex}"
        self._current_by_part(rows, buckets).write.partitionBy("part").parquet(f"{self.path}/{folder}")
        folders |= {name.split("=", 1)[1]: f"{folder}/{name}" for name in self._names(folder) if name.startswith("part=")}
        stored = TableVersion(number, buckets, rows.schema, folders)
        self._publish(stored)
        return stored

    def holds(self, number: int) -> bool:
        """Whether version ``number`` is stored."""
        return number in self._numbers()

    # -------------------------------------------------------------- parts and manifests

    def part(self) -> Column:
        """Name of the part that a row belongs to."""
        newest = self.newest()
        return self._part(newest.buckets if newest else self.buckets)

    def _part(self, buckets: int) -> Column:
        """Name of a row's part; made of characters that a folder name keeps as they are."""
        file_name = F.regexp_replace(F.coalesce(F.col(self.file_column), F.lit("")), "[^A-Za-z0-9._-]", "_")
        return F.concat(file_name, F.lit("-"), F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("string"))

    def _current_by_part(self, rows: DataFrame, buckets: int) -> DataFrame:
        """The current ones of ``rows`` with their ``part``.

        All versions of a key belong to one part, so they meet where that part is written and the wide rows move once.
        """
        placed = rows.withColumn("part", self._part(buckets)).repartition("part")
        return current_rows(placed, ["part", *self.key], self.version_column, add_year=False)

    def _parts_of(self, rows: DataFrame, buckets: int) -> list[str]:
        """The parts that ``rows`` fall into: at most buckets times snapshot files."""
        return [r[0] for r in rows.select(self._part(buckets)).distinct().collect()]

    def _rows(self, version: TableVersion, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{version.folders[p]}" for p in parts if p in version.folders]
        if not paths:
            return self.spark.createDataFrame([], version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _fs(self, below: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{below}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._fs(folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _numbers(self) -> list[int]:
        return [int(n.removesuffix(".json")) for n in self._names("versions") if n.endswith(".json")]

    def _load(self, number: int) -> TableVersion:
        if number not in self._loaded:  # a stored version never changes
            fs, path = self._fs(f"versions/{number:08d}.json")
            source = fs.open(path)
            try:
                held = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
            finally:
                source.close()
            self._loaded[number] = TableVersion(number, held["buckets"], StructType.fromJson(held["schema"]), held["folders"])
        return self._loaded[number]

    def _publish(self, version: TableVersion) -> None:
        """Write the manifest under another name, then rename it, so that it appears whole or not at all."""
        held = {"buckets": version.buckets, "schema": version.schema.jsonValue(), "folders": version.folders}
        fs, draft = self._fs(f"versions/{uuid.uuid4().hex}.draft")
        _, final = self._fs(f"versions/{version.number:08d}.json")
        out = fs.create(draft)
        try:
            out.write(bytearray(json.dumps(held).encode()))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has stored version {version.number} of {self.path}")
