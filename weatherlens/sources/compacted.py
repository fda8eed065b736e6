"""The compacted part of a weather table.

Loads stay in their folders (``load_id=<load>/obs_date=<date>``), where streams
find them. A compaction copies the rows of finished loads into a few files per
date and then records in one small file which copy of each date and which loads
it stands for::

    <table>/_compacted/generation=<id>/obs_date=<date>/   rows, with their load_id
    <table>/_compacted/states/<number>-<id>                 the record

Spark skips these folders when it reads the table's own, so streams never see a
row twice. ``read_weather`` takes the newest record's dates, and from the load
folders only what the record doesn't stand for. The record appears at once, so
every reader sees each row once, before and after it.

A load that is written again leaves a note in ``_replaced``. Its folder then
counts instead of the copies in records that are older than the note.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from weatherlens.sources.fs import HadoopFs

FOLDER, STATES, REPLACED = "_compacted", "states", "_replaced"


@dataclass
class Compacted:
    """Dates with the generation that holds them, loads copied, and the notes known at the time."""

    dates: dict[str, str] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)
    notes: list[str] = field(default_factory=list)
    number: int = 0

    def stale_loads(self, notes: list[str]) -> set[str]:
        """Copied loads that were written again since."""
        return {n.rpartition("~")[0] for n in set(notes) - set(self.notes)} & set(self.loads)

    def date_folders(self, table: str, dates: set[str] | None = None) -> list[str]:
        return [f"{table.rstrip('/')}/{FOLDER}/generation={g}/obs_date={d}"
                for d, g in self.dates.items() if dates is None or d in dates]


def current(fs: HadoopFs) -> Compacted | None:
    """The newest record of a table, or None for a table that was never compacted."""
    names = [n for n in fs.files(FOLDER, STATES) if not n.startswith(".")]
    if not names:
        return None
    newest = max(names)
    return Compacted(**json.loads(fs.read_text(FOLDER, STATES, newest)), number=int(newest.partition("-")[0]))


def record(fs: HadoopFs, state: Compacted) -> None:
    """Make ``state`` the table's newest record."""
    text = json.dumps({"dates": state.dates, "loads": state.loads, "notes": state.notes})
    fs.write_text(text, FOLDER, STATES, f"{state.number:09d}-{uuid.uuid4().hex[:8]}")


def note_replacement(spark: SparkSession, table: str, load_id: str) -> None:
    """Tell readers that a load's folder counts instead of copies made before."""
    HadoopFs(spark, table).touch(REPLACED, f"{load_id}~{uuid.uuid4().hex[:12]}")


def load_folders(fs: HadoopFs) -> dict[str, str]:
    """Folder of each load."""
    return {d.removeprefix("load_id="): d for d in fs.subfolders() if d.startswith("load_id=")}
