"""An append-only commit log for atomic writes that never overwrite or delete data.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. An interrupted job leaves the previous state readable, and readers never see partial writes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from staycourse.sources.files import FileSystem

_COMMIT_MARKER = "_commit.json"
_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|part|since(?P<since>\d+))-[0-9a-f]+"
)


class Commit(NamedTuple):
    """A completed write."""

    number: int
    path: str


class CommitLog:
    """A directory of commits. A full commit supersedes all earlier ones; an incremental one appends.

    An incremental commit written with `since` also supersedes those from that number onwards.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)

    def live(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or the one `before` a commit number, oldest first.

        Commits are deduplicated by number, since a replayed micro-batch can commit twice.
        """
        commits: dict[int, Commit] = {}
        for match in filter(
            None,
            map(_COMMIT_NAME_PATTERN.fullmatch, reversed(self.files.names(self.path))),
        ):
            number = int(match["number"])
            path = f"{self.path}/{match[0]}"
            is_candidate = number not in commits and (before is None or number < before)
            if is_candidate and self.files.exists(f"{path}/{_COMMIT_MARKER}"):
                commits[number] = Commit(number, path)
                if match["kind"] == "full":
                    break
                before = int(match["since"]) if match["since"] else before
        return sorted(commits.values())

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        commits = self.live()
        return (
            json.loads(self.files.read_text(f"{commits[-1].path}/{_COMMIT_MARKER}"))
            if commits
            else {}
        )

    def commit(
        self,
        write_fn: Callable[[str], object],
        *,
        full: bool,
        number: int | None = None,
        notes: Mapping[str, Any] | None = None,
        since: int | None = None,
    ) -> Commit:
        """Call `write_fn` with a new subdirectory path, then write the commit marker."""
        if number is None:
            number = max((commit.number for commit in self.live()), default=-1) + 1
        kind = "full" if full else "part" if since is None else f"since{since}"
        path = f"{self.path}/{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        write_fn(path)
        self.files.write_text(f"{path}/{_COMMIT_MARKER}", json.dumps(notes or {}))
        return Commit(number, path)
