"""Atomic publishing of versioned outputs.

A run writes to a new ``<path>/version=<n>`` folder and then creates the marker file ``<path>/_published/<n>``.
Readers use the highest-numbered marker, so a failed run leaves the previous release current and a successful
run replaces it atomically. Nothing is overwritten or deleted. Each path supports one writer at a time.

Releases of multiple outputs can share a commit. Readers ignore them until the commit marker exists.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from revpulse.errors import MissingInputError
from revpulse.sources import files
from revpulse.sources.formats import read_files, run_writes_concurrently, write_files

VERSION = "version"

# Name of the data subfolder in a single-table release.
ROWS = "rows"


@dataclass(frozen=True)
class Release:
    """A numbered version of an output and the metadata (``notes``) published with it."""

    path: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The folder containing this version's data files."""
        return f"{self.path}/{VERSION}={self.number}"


def find_release(
    spark: SparkSession,
    path: str,
    last_seen: Release | None = None,
    commit: str | None = None,
) -> Release | None:
    """Return the current release, or None if there is none. Pass ``commit`` to include its uncommitted releases.

    Skips the file listing if no version has been started after ``last_seen``.
    """
    if last_seen and not files.exists(
        spark, Release(path, last_seen.number + 1).folder
    ):
        return last_seen
    for marker in files.matches_from_last(spark, f"{path}/_published/*[0-9]"):
        metadata = json.loads(files.read_text(spark, f"{path}/_published/{marker}"))
        release_commit = metadata.get("commit")
        if release_commit in (None, commit) or files.exists(
            spark, _get_commit_marker_path(get_parent_folder(path), release_commit)
        ):
            return Release(path, int(marker), metadata)
    return None


def get_current_release(
    spark: SparkSession,
    path: str,
    last_seen: Release | None = None,
    commit: str | None = None,
) -> Release:
    """Return the current release, or raise ``MissingInputError`` if there is none."""
    release = find_release(spark, path, last_seen, commit)
    if release is None:
        raise MissingInputError(f"nothing has been published at {path}")
    return release


@contextmanager
def new_release(
    spark: SparkSession,
    path: str,
    last_seen: Release | None = None,
    commit: str | None = None,
) -> Iterator[Release]:
    """Yield a new release to write to, and publish it if the block exits without an error."""
    previous = find_release(spark, path, last_seen, commit)
    # Skip orphaned version folders left by failed runs.
    candidates = (
        Release(path, version)
        for version in count(previous.number + 1 if previous else 1)
    )
    release = next(
        candidate
        for candidate in candidates
        if not files.exists(spark, candidate.folder)
    )
    if commit:
        release.notes["commit"] = commit
    yield release
    files.write_text(
        spark, f"{path}/_published/{release.number:010}", json.dumps(release.notes)
    )


@contextmanager
def new_commit(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a commit ID for outputs directly under ``folder``. Its releases become visible on successful exit."""
    commit = uuid.uuid4().hex
    yield commit
    files.write_text(spark, _get_commit_marker_path(folder, commit), "")


def get_parent_folder(path: str) -> str:
    """Return the parent folder of an output path."""
    return posixpath.dirname(str(path).rstrip("/")) or "."


def publish(
    spark: SparkSession,
    path: str,
    dfs: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish the DataFrames as one release, one subfolder each, and return DataFrames over the published files."""
    with new_release(spark, path) as release:
        folders = {name: f"{release.folder}/{name}" for name in dfs}
        run_writes_concurrently(
            spark,
            [
                partial(write_files, dfs[name], folders[name], file_format)
                for name in dfs
            ],
        )
    return {
        name: read_files(spark, folders[name], dfs[name].schema, file_format)
        for name in dfs
    }


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as JSON Lines, preserving row order, and return a DataFrame over the published files."""
    return publish(df.sparkSession, path, {ROWS: df}, "json")[ROWS]


def publish_to_catalog(df: DataFrame, path: str, view_name: str) -> None:
    """Publish a DataFrame as Parquet and create or replace the catalog view ``view_name`` over it."""
    spark = df.sparkSession
    publish(spark, path, {ROWS: df})
    location = files.qualify_path(
        spark, f"{get_current_release(spark, path).folder}/{ROWS}"
    ).replace("`", "``")
    quoted_view = ".".join(
        f"`{part.replace('`', '``')}`" for part in view_name.split(".")
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_view} AS SELECT * FROM parquet.`{location}`"
    )


def _get_commit_marker_path(folder: str, commit: str) -> str:
    return f"{folder}/_published/commits/{commit}"
