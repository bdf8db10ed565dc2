"""Atomic folder replacement and completion checkpoints for pipeline steps."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from beatbook.sources import files


class PublishedFolder:
    """A versioned folder whose contents are replaced atomically.

    Writes alternate between two slots. A new version is written to the inactive slot and becomes current only
    once a commit marker with a higher version number is written. If the writer fails before that, readers still
    see the previous version. A new version may be computed from the previous one. Concurrent writers are not
    supported.
    """

    _SLOTS = ("even", "odd")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def slot(self, version: int) -> str:
        return f"{self.path}/{self._SLOTS[version % 2]}"

    def edition(self) -> int:
        """Return the latest published version number, or 0 if nothing has been published."""
        markers = (
            files.read_json(self.spark, f"{self.path}/{slot}.json")
            for slot in self._SLOTS
        )
        return max((marker["edition"] for marker in markers if marker), default=0)

    def current(self) -> str | None:
        """Return the folder of the current version, or None if nothing has been published."""
        version = self.edition()
        return self.slot(version) if version else None

    def require(self) -> str:
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return folder

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` to overwrite the inactive slot, then commit that slot as the current version."""
        version = self.edition() + 1
        folder = self.slot(version)
        write_fn(folder)
        files.write_text(self.spark, f"{folder}.json", json.dumps({"edition": version}))
        return folder


class StepCheckpoint:
    """Tracks step completion so a restarted run can skip steps that already finished on the same input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def once(
        self,
        step: str,
        source_path: str,
        action: Callable[[], object],
        settings: object = None,
    ) -> bool:
        """Run ``action`` unless it already finished with the same settings and the same files in ``source_path``.

        Return whether the action ran.
        """
        marker_path = f"{self.path}/{step}"
        finished_status = f"finished {files.get_file_listing(self.spark, source_path).fingerprint} {settings!r}"
        if files.read_text(self.spark, marker_path) == finished_status:
            return False
        files.write_text(self.spark, marker_path, "started")
        action()
        files.write_text(self.spark, marker_path, finished_status)
        return True

    def require(self, step: str) -> None:
        """Raise unless the step's last attempt finished, so downstream steps never read partial output."""
        if not (files.read_text(self.spark, f"{self.path}/{step}") or "").startswith(
            "finished"
        ):
            raise RuntimeError(
                f"The {step} step has not finished; run the stage that it belongs to first"
            )
