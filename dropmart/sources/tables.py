"""Parquet tables with atomic append, replace and upsert.

Each write goes to a new subfolder of the table, a *commit*, which becomes visible only once Spark
writes its ``_SUCCESS`` marker. Commits are never renamed, overwritten or deleted, so writes are
also atomic on object stores, and a DataFrame keeps reading the snapshot it was created from.
A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.sources.folders import (
    hash_file_versions,
    glob_paths,
    read_text_file,
    write_text_file,
)

_LABEL = r"[\w.-]*"
_FINISHED_COMMIT = re.compile(
    rf"(?P<path>.*/commit=(?P<number>\d+)-(?P<kind>full|more)-\w+-(?P<label>{_LABEL}))/_SUCCESS"
)


class Commit(NamedTuple):
    """A completed write. A full commit is a snapshot of the table; all others are incremental."""

    number: int
    is_full: bool
    label: str
    path: str


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a sequence of commits.

    Attributes:
        key: If given, a row supersedes rows with the same key in earlier commits, making
            :meth:`append` an upsert that writes only the changed rows.
        partition_by: Columns to partition each commit by. They must come last in the schema.
        history: Path to external Parquet data that seeds the table. It is read in place and
            never modified, so seeding from a large existing log copies no data. The first
            write records the path, after which this argument is no longer needed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    history: str | None = None

    def commits(self) -> list[Commit]:
        """List all completed commits, oldest first."""
        success_markers = glob_paths(self.spark, f"{self.path}/commit=*/_SUCCESS")
        return sorted(
            Commit(
                int(match["number"]),
                match["kind"] == "full",
                match["label"],
                match["path"],
            )
            for match in map(_FINISHED_COMMIT.fullmatch, success_markers)
        )

    def current_commits(self) -> list[Commit]:
        """List the commits in the current snapshot: the latest full commit and all later ones."""
        commits = self.commits()
        return commits[_last_full_commit_index(commits) :]

    def superseded_commits(self) -> list[Commit]:
        """List superseded commits, which a retention job may delete once they have no readers.

        The latest labelled commit is always excluded because it records that its write completed.
        """
        commits = self.commits()
        latest_labelled = [commit for commit in commits if commit.label][-1:]
        superseded = commits[: _last_full_commit_index(commits)]
        return [commit for commit in superseded if commit not in latest_labelled]

    def version(self) -> str:
        """Return a version identifier that is stable across appends.

        It changes when the table is replaced, or when a ``history`` file is added or rewritten.
        """
        commits = self.current_commits()
        if commits and commits[0].is_full:
            return str(commits[0].number)
        history_path = self._history(commits)
        return hash_file_versions(self.spark, history_path) if history_path else "0"

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def read(self, *, since: int = 0) -> DataFrame:
        """Read the current snapshot, which is empty if there are no commits and no history.

        With ``since``, read only commits numbered ``since`` or higher. History counts as commit 0.
        """
        commits = self.current_commits()
        df = self.read_commits(
            *(commit for commit in commits if commit.number >= since)
        )
        if since or any(commit.is_full for commit in commits):
            return df
        history_path = self._history(commits)
        if not history_path:
            return df
        return self.spark.read.schema(self.schema).parquet(history_path).unionByName(df)

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read the given partitions of the first ``partition_by`` column, listing no other files."""
        partition_names = {f"{self.partition_by[0]}={value}" for value in values}
        return self.read_commits(
            *(
                commit._replace(path=partition_path)
                for commit in self.current_commits()
                for partition_path in glob_paths(self.spark, f"{commit.path}/*=*")
                if partition_path.rpartition("/")[2] in partition_names
            )
        )

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the given commits, keeping the latest row per key if the table has a key."""
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(commit.path for commit in commits))
        if self.key and len(commits) > 1:
            # Each key has at most one row per commit, so the window partitions are small.
            dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("commit"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("commit", "_age")

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the committed rows. Labelled writes are idempotent."""
        return self._write(df, "more", label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(df, "full", label)

    def create_if_absent(self, df: DataFrame) -> DataFrame:
        """Create the table from ``df`` if it does not exist, and return the table's contents."""
        return self.read() if self.exists() else self.replace(df)

    def compact(self) -> DataFrame:
        """Compact many small commits into a single commit with evenly sized files."""
        return self.replace(self.read().hint("rebalance", *self.partition_by))

    def _history(self, commits: list[Commit]) -> str | None:
        return (
            read_text_file(self.spark, f"{self.path}/_history")
            if commits
            else self.history
        )

    def _write(self, df: DataFrame, commit_type: str, label: str) -> DataFrame:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        matching_commits = [
            commit for commit in commits if label and commit.label == label
        ]
        if matching_commits:
            return self.read_commits(*matching_commits)
        if self.history and not commits and commit_type != "full":
            write_text_file(self.spark, f"{self.path}/_history", self.history)
        commit_number = commits[-1].number + 1 if commits else 1
        attempt_id = uuid.uuid4().hex[:8]
        path = (
            f"{self.path}/commit={commit_number:09d}-{commit_type}-{attempt_id}-{label}"
        )
        (
            df.selectExpr(*self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(path, partitionBy=list(self.partition_by) or None)
        )
        return self.read_commits(
            Commit(commit_number, commit_type == "full", label, path)
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` with ``df`` and return the committed rows."""
    return Table(df.sparkSession, path, df.schema).replace(df)


def _last_full_commit_index(commits: list[Commit]) -> int:
    return max(
        (index for index, commit in enumerate(commits) if commit.is_full), default=0
    )
