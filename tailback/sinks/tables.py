"""Parquet tables with atomic, idempotent batch writes.

A batch is written to a hidden staging directory and then renamed to ``commit=<number>.<tag>``, so a
crash leaves the table unchanged, and a replayed batch is detected by its tag. Like Spark's own
streaming checkpoints, this requires atomic renames and one writer per table at a time. Files are
never deleted or overwritten, so concurrent reads are safe.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tailback.filesystem import Location
from tailback.functions.times import utc_date
from tailback.schemas import DATE, schema_of, text_columns

# Tag prefix for compaction commits, which supersede earlier ones: "_merged-<level>-<first batch number>".
_MERGED = "_merged"


class Commit(NamedTuple):
    """A batch committed to a table. Commits are numbered in write order."""

    number: int
    tag: str

    @classmethod
    def parse(cls, name: str) -> Self:
        number, _, tag = name.partition(".")
        return cls(int(number), tag)

    @property
    def name(self) -> str:
        return f"{self.number:012d}.{self.tag}"

    @property
    def level(self) -> int:
        """The compaction level; 0 for an uncompacted batch."""
        return int(self.tag.split("-")[1]) if self.tag.startswith(_MERGED) else 0

    @property
    def first(self) -> int:
        """The number of the earliest batch included in this commit."""
        return int(self.tag.split("-")[2]) if self.level else self.number


# Maps each value of the first partition column, as written in directory names, to the commits containing it.
CommitsByPart = Mapping[str, Sequence[Commit]]


class AppendTable:
    """An append-only table with atomic batch commits. Also readable with ``spark.read.parquet(path)``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.folder.make_folder()
        self._list_commits()

    def commits(self) -> Sequence[Commit]:
        """Return the commits, oldest first. The listing is cached until another writer starts staging a batch."""
        if self._drafts_of_next().exists():
            self._list_commits()
        return self._commits

    def find(self, tag: str) -> Commit | None:
        """Return the commit with this tag, or None."""
        return self._by_tag.get(tag) if self.commits() else None

    def next_number(self) -> int:
        return _next_commit_number(self.commits())

    def path_of(self, commit: Commit) -> str:
        return f"{self.folder.uri}/commit={commit.name}"

    def parts(self, commits: Sequence[Commit] | None = None) -> CommitsByPart:
        """Group the given commits (default: all) by the partition values they contain."""
        partitions = defaultdict(list)
        for commit in self.commits() if commits is None else commits:
            for value in Location(self.spark, self.path_of(commit)).partitions(
                self.partition_by[0]
            ):
                partitions[value].append(commit)
        return partitions

    def paths_of(self, partitions: CommitsByPart) -> list[str]:
        col = self.partition_by[0]
        return [
            f"{self.path_of(commit)}/{col}={value}"
            for value, commits in partitions.items()
            for commit in commits
        ]

    def append(self, df: DataFrame, tag: str) -> Commit:
        """Append ``df`` unless this tag is already committed, and return the batch's commit."""
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(f"A tag consists of letters, digits, '_' and '-': {tag!r}")
        if commit := self.find(tag):
            # A stateful query only commits its state when the batch is evaluated, so evaluate replays too.
            df.write.save(format="noop", mode="append")
            return commit
        commit = Commit(self.next_number(), tag)
        staging_dir = self._drafts_of_next() / uuid.uuid4().hex
        df.to(self.schema).write.partitionBy(self.partition_by).parquet(staging_dir.uri)
        staging_dir.move_to(Location(self.spark, self.path_of(commit)))
        self._commits = (*self._commits[: bisect_left(self._commits, commit)], commit)
        self._by_tag[tag] = commit
        return commit

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (default: all that currently exist)."""
        return self.read_labelled(commits).select(self.schema.fieldNames())

    def read_labelled(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Like ``read``, but include each row's ``commit`` name, which sorts in write order."""
        return self._read_folders(
            [
                self.path_of(commit)
                for commit in (self.commits() if commits is None else commits)
            ]
        )

    def read_parts(self, partitions: CommitsByPart) -> DataFrame:
        """Like ``read_labelled``, but read only the given partitions of the given commits."""
        return self._read_folders(self.paths_of(partitions))

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table as a stream. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.schema(self._stored_schema()).options(
            **(options or {})
        )
        return reader.parquet(self.folder.uri).select(self.schema.fieldNames())

    def _list_commits(self) -> None:
        self._commits = tuple(
            Commit.parse(name) for name in self.folder.partitions("commit")
        )
        self._by_tag = {commit.tag: commit for commit in self._commits}

    def _drafts_of_next(self) -> Location:
        return self.folder / f"_drafts/{_next_commit_number(self._commits)}"

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            # Unlike createDataFrame([]), this needs no Python worker, and the optimizer knows that it is empty.
            return self.spark.range(1).limit(0).select().to(self._stored_schema())
        # Pass explicit commit paths: Spark treats two reads of the same directory as the same data.
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", self.folder.uri)
            .parquet(*paths)
        )

    def _stored_schema(self) -> StructType:
        data = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        return schema_of(
            data,
            text_columns("commit"),
            StructType([self.schema[name] for name in self.partition_by]),
        )


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only the batch, so its cost is independent of table size, and commits are merged
    at read time. To limit their number, every ``fan_in`` commits at one level are compacted into one
    at the next level. After n batches, a row has been rewritten only log(n) times.

    Rows with the same key are deduplicated by keeping the greatest ``newest_by`` values (nulls sort
    lowest), with ties going to the latest write. The ``counters`` columns are summed instead of replaced.

    If ``day_of`` names a key column, a new table is partitioned by its UTC date. Reads then merge
    only the partitions that appear in multiple commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        counters: Sequence[str] = (),
        fan_in: int = 16,
        day_of: str | None = None,
    ):
        """Open the table, creating it if it does not exist."""
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.schema = schema
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.counters = list(counters)
        self.fan_in = fan_in
        expected = {
            "columns": [
                [field.name, field.dataType.simpleString()] for field in schema
            ],
            "keys": self.keys,
            "newest_by": self.newest_by,
            "counters": self.counters,
        }
        stored_json = _get_definition_file(spark, path).write_if_absent(
            json.dumps({**expected, "day_of": day_of})
        )
        self.definition = json.loads(stored_json)
        self.day_of = self.definition.pop("day_of", None)
        if self.definition != expected:
            raise ValueError(
                f"{path} already holds a different table: {self.definition}"
            )
        partition_schema = schema_of(utc_day=DATE) if self.day_of else schema_of()
        self._log = AppendTable(
            spark,
            path,
            schema_of(schema, partition_schema),
            partition_schema.fieldNames(),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` from its stored definition, or return None if it does not exist."""
        definition_file = _get_definition_file(spark, path)
        if not definition_file.exists():
            return None
        definition = json.loads(definition_file.read_text())
        schema = StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in definition.pop("columns"))
        )
        return cls(spark, path, schema, **definition)

    def find(self, tag: str) -> Commit | None:
        """Return the commit with this tag, or None."""
        return self._log.find(tag)

    def is_new(self) -> bool:
        """Return True if the table has no commits yet."""
        return not self._log.commits()

    def upsert(self, df: DataFrame, tag: str, unique: bool = False) -> Commit:
        """Upsert a batch, once per tag. Set ``unique`` to skip a shuffle if ``df`` already has one row per key."""
        if tag.startswith(_MERGED):
            raise ValueError(f"Tags that start with {_MERGED!r} are reserved: {tag!r}")
        df = df.to(self.schema)
        commit = self._append(df if unique else self._merge(df, self.newest_by), tag)
        while commits_to_compact := self._full_level():
            self._replace(commits_to_compact)
        return commit

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys selected by ``key_filter``.

        Both ``key_filter`` and downstream filters on the keys are applied before commits are merged.
        """
        return self._read(self._live_commits(), key_filter)

    def changes(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the rows written by the given upserts (default: all)."""
        if commits is None:
            commits = [commit for commit in self._log.commits() if commit.level == 0]
        return self._log.read(commits).select(self.schema.fieldNames())

    def compact(self) -> None:
        """Compact all active commits into one, so reads need no shuffle until the next upsert."""
        active_commits = self._live_commits()
        if len(active_commits) > 1:
            self._replace(active_commits)

    def obsolete_folders(self) -> list[str]:
        """Return the directories superseded by compaction, for a retention policy to remove.

        The latest batch is always excluded: it may still be replayed, and its directory is needed to detect that.
        """
        commits = self._log.commits()
        batches = [commit for commit in commits if commit.level == 0]
        retained_commits = {*_get_active_commits(commits), *batches[-1:]}
        return [
            self._log.path_of(commit)
            for commit in commits
            if commit not in retained_commits
        ]

    def _live_commits(self) -> list[Commit]:
        return _get_active_commits(self._log.commits())

    def _full_level(self) -> list[Commit]:
        candidates = self._live_commits()[-self.fan_in :]
        return (
            candidates
            if len(candidates) == self.fan_in
            and candidates[0].level == candidates[-1].level
            else []
        )

    def _append(self, df: DataFrame, tag: str) -> Commit:
        return self._log.append(
            df.withColumn("utc_day", utc_date(self.day_of)) if self.day_of else df, tag
        )

    def _replace(self, commits: Sequence[Commit]) -> None:
        self._append(
            self._read(commits, lambda df: df),
            f"{_MERGED}-{commits[0].level + 1}-{commits[0].first}",
        )

    def _read(
        self, commits: Sequence[Commit], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        columns = self.schema.fieldNames()
        order_by = [*self.newest_by, "commit"]
        if len(commits) <= 1:
            return key_filter(self._log.read(commits)).select(columns)
        if not self.day_of:
            return self._merge(key_filter(self._log.read_labelled(commits)), order_by)
        days = self._log.parts(commits).items()
        disjoint_df = self._log.read_parts(
            {day: day_commits for day, day_commits in days if len(day_commits) == 1}
        )
        overlapping_df = self._log.read_parts(
            {day: day_commits for day, day_commits in days if len(day_commits) > 1}
        )
        return (
            key_filter(disjoint_df)
            .select(columns)
            .union(self._merge(key_filter(overlapping_df), order_by))
        )

    def _merge(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        value_cols = [
            name
            for name in self.schema.fieldNames()
            if name not in self.keys + self.counters
        ]
        aggregates = [F.sum(name).alias(name) for name in self.counters]
        if value_cols:
            aggregates.append(
                F.max(struct(*dict.fromkeys([*order_by, *value_cols]))).alias("_winner")
            )
        # max(struct) sorts by the grouping keys. Reversing them puts the timestamp first, clustering files by time.
        merged = (
            df.groupBy(self.keys[::-1]).agg(*aggregates)
            if aggregates
            else df.select(self.keys).distinct()
        )
        return merged.select(
            [
                f"_winner.{name}" if name in value_cols else name
                for name in self.schema.fieldNames()
            ]
        )


def _get_definition_file(spark: SparkSession, path: str) -> Location:
    return Location(spark, path) / "_definition.json"


def _next_commit_number(commits: Sequence[Commit]) -> int:
    return commits[-1].number + 1 if commits else 0


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active_commits, end = [], len(commits)
    while end:
        active_commits.append(commits[end - 1])
        end = bisect_left(commits, (active_commits[-1].first,))
    return active_commits[::-1]
