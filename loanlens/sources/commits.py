"""Warehouse commit log: numbered JSON manifests that list each table's data files."""

import json
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from typing import NamedTuple

from loanlens.sources.files import FileSystemClient
from loanlens.sources.layout import Part


class Run(NamedTuple):
    """A completed job run, with the path and schema of its report, if any."""

    run_id: str
    report_path: str | None = None
    report_schema: str | None = None


@dataclass(frozen=True)
class Commit:
    """A snapshot of each table's parts, each stream's last batch and the committing run, if any."""

    number: int = 0
    tables: dict[str, list[Part]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    run: Run | None = None


class CommitLog:
    """A log of commits stored in one folder and numbered consecutively from 1."""

    def __init__(self, files: FileSystemClient, folder: str) -> None:
        self._files = files
        self._folder = folder

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one. Exponential search avoids a folder listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.read(number) if number else Commit()

    def read(self, number: int) -> Commit:
        """Read the commit with the given number."""
        commit = Commit(**json.loads(self._files.read_text(self._path(number))))
        tables = {
            name: [Part(*part) for part in parts]
            for name, parts in commit.tables.items()
        }
        return replace(commit, tables=tables, run=commit.run and Run(*commit.run))

    def finished(self, run_id: str, latest: Commit) -> Run | None:
        """Return the run with ``run_id`` if it was committed as of ``latest``, otherwise None."""
        if latest.run and latest.run.run_id == run_id:
            return latest.run
        path = self._run_path(run_id)
        return (
            Run(*json.loads(self._files.read_text(path)))
            if self._files.exists(path)
            else None
        )

    def append(self, latest: Commit, pending: Commit) -> None:
        """Commit ``pending`` after ``latest``. Raise ``FileExistsError`` if ``latest`` is stale.

        The run in ``latest`` is first archived to its own file, so commits do not grow over time.
        """
        if latest.run:
            with suppress(FileExistsError):
                self._files.create_text(
                    self._run_path(latest.run.run_id), json.dumps(latest.run)
                )
        commit = replace(pending, number=latest.number + 1)
        self._files.create_text(self._path(commit.number), json.dumps(asdict(commit)))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"

    def _run_path(self, run_id: str) -> str:
        return f"{self._folder}/runs/{sha256(run_id.encode()).hexdigest()}.json"
