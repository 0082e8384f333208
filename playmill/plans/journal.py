"""Persistent journal of completed refresh steps."""

from __future__ import annotations

import json
import threading
from dataclasses import asdict
from typing import Any

from playmill.sources import files
from playmill.sources.tables import LoadReport
from playmill.sources.warehouse import Warehouse


class RunJournal:
    """Tracks a run's completed steps in a small JSON file in the warehouse root.

    An incomplete run is resumed only if its ``identity`` (the input files and options) matches.
    Otherwise the journal starts empty.
    """

    def __init__(self, warehouse: Warehouse, identity: dict[str, Any]) -> None:
        self._spark = warehouse.spark
        self._path = f"{warehouse.root}/refresh-journal.json"
        self._identity = identity
        self._lock = threading.Lock()
        last_run = self._read()
        resumable = last_run.get("identity") == identity and not last_run["complete"]
        self.finished = (
            {step: LoadReport(**counts) for step, counts in last_run["steps"].items()}
            if resumable
            else {}
        )
        self._write(complete=False)

    def record(self, step: str, report: LoadReport) -> None:
        """Record a completed step."""
        with self._lock:
            self.finished[step] = report
            self._write(complete=False)

    def close(self) -> None:
        """Mark the run as complete, so that the next run starts from the beginning."""
        self._write(complete=True)

    def _read(self) -> dict[str, Any]:
        if not files.exists(self._spark, self._path):
            return {}
        try:
            return json.loads(files.read_text(self._spark, self._path))
        except json.JSONDecodeError:
            # An interrupted write truncated the file. All steps are idempotent, so restarting is safe.
            return {}

    def _write(self, *, complete: bool) -> None:
        steps = {step: asdict(report) for step, report in self.finished.items()}
        content = {"identity": self._identity, "complete": complete, "steps": steps}
        files.write_text(self._spark, self._path, json.dumps(content, indent=2))
