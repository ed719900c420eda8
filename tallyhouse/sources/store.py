"""Versioned Parquet tables under one shared root, committed through an append-only log.

Plain Parquet has no MERGE, UPDATE or DELETE, and overwriting a table that a
query still reads fails (or, by path, deletes the data first). Each write
therefore goes to a new data folder, and becomes the table's content only when
one small manifest file (JSON lines) is appended to the store's log. A run that
stops before that append leaves the previous version intact; its folder is
never read. The log is one folder for the whole store, so one append can
commit new versions of several tables at once (a ``transaction``).

A table may be split into parts (calendar months of sale for purchase tables):
a commit then rewrites only the parts it touches and carries every other part's
folder over from the previous manifest, so a monthly load rewrites a few months,
not the whole history. The manifest also keeps each part's row count and largest
value of a tracked column, so high-water marks come from metadata, not scans.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.literal import literal_rows

LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_value", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

WHOLE = "__whole__"


def _json_value(value):
    return value.isoformat() if hasattr(value, "isoformat") else value


@dataclass(frozen=True)
class Part:
    part: str
    path: str
    rows: int
    max_value: object


@dataclass(frozen=True)
class Manifest:
    version: int
    run_key: str | None
    note: str | None
    parts: tuple[Part, ...]

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts)

    @property
    def max_value(self):
        values = [p.max_value for p in self.parts if p.max_value is not None]
        return max(values) if values else None


EMPTY = Manifest(version=0, run_key=None, note=None, parts=())


class TableStore:
    """Tables kept as data folders plus a manifest log, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        # Manifests this store committed or read; the store assumes a single writer.
        self._known: dict[str, Manifest] = {}
        # A store over a folder made for this run starts empty: no log needs reading.
        self._fresh = fresh
        # Called as before_commit(table_names) once the data of new versions is written
        # and just before they are committed (for progress reporting or fault injection).
        self.before_commit = None
        self._pending: list | None = None

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self._log_path())
        except AnalysisException:
            return None

    def manifest(self, name: str) -> Manifest:
        """The latest committed manifest (version 0 and no parts if never written)."""
        if name in self._known:
            return self._known[name]
        if self._fresh:
            return EMPTY
        log = self._log()
        if log is None:
            return EMPTY
        mine = log.where(F.col("table") == name)
        # The latest version as a value first: a scalar subquery pushed into the
        # JSON reader's filters does not compile to code in this Spark version.
        latest = mine.agg(F.max("version")).first()[0]
        if latest is None:
            return EMPTY
        rows = mine.where(F.col("version") == F.lit(latest)).collect()
        if not rows:
            return EMPTY
        parts = tuple(Part(r.part, r.path, r.rows, r.max_value) for r in rows if r.path is not None)
        m = Manifest(version=rows[0].version, run_key=rows[0].run_key, note=rows[0].note,
                     parts=parts)
        self._known[name] = m
        return m

    def history(self, name: str) -> DataFrame:
        """Every committed manifest row of one table, one per (version, part)."""
        log = self._log()
        if log is None:
            return literal_rows(self.spark, [], LOG_SCHEMA)
        return log.where(F.col("table") == name)

    def exists(self, name: str) -> bool:
        return self.manifest(name).version > 0

    def read(self, name: str, schema: T.StructType, manifest: Manifest | None = None,
             parts: list[str] | None = None) -> DataFrame:
        """The committed content (optionally only some parts) with a fixed schema."""
        m = manifest if manifest is not None else self.manifest(name)
        chosen = [p for p in m.parts if parts is None or p.part in parts]
        paths = [p.path for p in chosen if p.rows > 0]
        if not paths:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, name: str, version: int, run_key: str | None, note: str | None,
                parts: list[Part]) -> Manifest:
        m = Manifest(version, run_key, note, tuple(parts))
        rows = [(name, version, run_key, p.part, p.path, p.rows, p.max_value, note) for p in parts]
        if not rows:
            rows = [(name, version, run_key, None, None, 0, None, note)]
        if self._pending is not None:
            self._pending.append((name, m, rows))
            self._known[name] = m
            return m
        self._append([name], rows)
        self._known[name] = m
        return m

    def _append(self, names: list[str], rows: list[tuple]) -> None:
        if self.before_commit is not None:
            self.before_commit(names)
        # One small file of JSON lines, moved into place by the job commit: the atomic
        # switch. A single text literal keeps this write as cheap as a write can be.
        names_ = [f.name for f in LOG_SCHEMA.fields]
        text = "\n".join(json.dumps({k: _json_value(v) for k, v in zip(names_, r)}) for r in rows)
        (self.spark.range(1).select(F.lit(text).alias("value"))
         .write.mode("append").text(self._log_path()))

    @contextmanager
    def transaction(self):
        """Commit every version written inside the block together, in one log append.

        If the block raises, nothing of it is committed and the tables keep
        their previous versions.
        """
        if self._pending is not None:
            yield self
            return
        self._pending = []
        before = dict(self._known)
        try:
            yield self
            pending, self._pending = self._pending, None
            if pending:
                self._append([n for n, _, _ in pending], [r for _, _, rows in pending for r in rows])
        except BaseException:
            self._pending = None
            self._known = before
            raise

    def _new_folder(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/data/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def write_whole(self, name: str, df: DataFrame, run_key: str | None = None,
                    note: str | None = None, track: str | None = None,
                    base: Manifest | None = None) -> Manifest:
        """Replace the whole table with ``df``."""
        prev = base if base is not None else self.manifest(name)
        version = prev.version + 1
        folder = self._new_folder(name, version)
        obs = Observation(f"stats_{uuid.uuid4().hex[:8]}")
        max_col = (F.max(track).cast("timestamp_ntz") if track
                   else F.lit(None).cast("timestamp_ntz"))
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), max_col.alias("max_value"))
        observed.write.mode("errorifexists").parquet(folder)
        stats = obs.get
        return self._commit(name, version, run_key, note,
                            [Part(WHOLE, folder, stats["rows"], stats["max_value"])])

    def write_parts(self, name: str, df: DataFrame, part_col: str, touched: list[str] | None,
                    run_key: str | None = None, note: str | None = None,
                    track: str | None = None, base: Manifest | None = None) -> Manifest:
        """Replace the parts listed in ``touched`` with the rows of ``df``.

        ``df`` must hold the complete new content of the touched parts (with a
        ``part_col`` column naming each row's part) and nothing else. A touched
        part left without rows disappears from the table; untouched parts keep
        their folders. With ``touched`` None, ``df`` replaces all parts, and
        needn't be computed once more to list them.
        """
        prev = base if base is not None else self.manifest(name)
        version = prev.version + 1
        folder = self._new_folder(name, version)
        whole = touched is None
        touched = sorted(set(touched or []))
        kept = [] if whole else [p for p in prev.parts if p.part not in set(touched)]
        new_parts: list[Part] = []
        if whole or touched:
            df.write.mode("errorifexists").partitionBy(part_col).parquet(folder)
            # Part statistics from the written folder: the part column comes from the
            # folder names and only the tracked column is read. (Observed metrics would
            # need two expressions per part; a month-heavy run would then spend more
            # compiling them than this small job costs.)
            data_cols = [f for f in df.schema.fields if f.name != part_col]
            written = self.spark.read.schema(
                T.StructType(data_cols + [T.StructField(part_col, T.StringType())])) \
                .option("basePath", folder).parquet(folder)
            max_col = (F.max(track).cast("timestamp_ntz") if track
                       else F.lit(None).cast("timestamp_ntz"))
            stats = written.groupBy(part_col).agg(F.count(F.lit(1)).alias("rows"),
                                                  max_col.alias("max_value")).collect()
            for r in stats:
                if not whole and r[part_col] not in set(touched):
                    raise ValueError(f"rows outside the touched parts of {name}")
                new_parts.append(Part(r[part_col], f"{folder}/{part_col}={r[part_col]}",
                                      r["rows"], r["max_value"]))
        parts = sorted(kept + new_parts, key=lambda p: p.part)
        return self._commit(name, version, run_key, note, parts)

    def append(self, name: str, df: DataFrame, run_key: str, note: str | None = None,
               track: str | None = None) -> Manifest:
        """Add ``df`` as a new part named ``run_key``; earlier parts stay as they are."""
        prev = self.manifest(name)
        version = prev.version + 1
        folder = self._new_folder(name, version)
        obs = Observation(f"stats_{uuid.uuid4().hex[:8]}")
        max_col = (F.max(track).cast("timestamp_ntz") if track
                   else F.lit(None).cast("timestamp_ntz"))
        df.observe(obs, F.count(F.lit(1)).alias("rows"), max_col.alias("max_value")) \
            .write.mode("errorifexists").parquet(folder)
        stats = obs.get
        parts = [p for p in prev.parts if p.part != run_key]
        parts.append(Part(run_key, folder, stats["rows"], stats["max_value"]))
        return self._commit(name, version, run_key, note, parts)

    def mark_run(self, name: str, run_key: str, note: str | None = None,
                 base: Manifest | None = None) -> Manifest:
        """Commit a new version with unchanged content, recording that a run finished."""
        prev = base if base is not None else self.manifest(name)
        return self._commit(name, prev.version + 1, run_key, note, list(prev.parts))
