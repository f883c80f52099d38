"""Manifests that record a full snapshot of a table after each write, so readers avoid directory listings."""

import json

from skyledger.sources.folders import Folder


class ManifestLog:
    """A log of JSON manifests numbered from 0. Adding a manifest commits a write, and only the latest is read."""

    def __init__(self, table_root: Folder):
        self._folder = table_root / "_manifests"
        self.count = self._folder.first_missing("{}.json", start=0)

    def latest(self) -> dict:
        return (
            json.loads(self._folder.read_text(f"{self.count - 1}.json"))
            if self.count
            else {}
        )

    def add(self, manifest: dict) -> None:
        self._folder.write_text(f"{self.count}.json", json.dumps(manifest))
        self.count += 1
