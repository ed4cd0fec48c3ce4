"""Declarative configuration for the table pairs to reconcile."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from tieout.functions.names import Key
from tieout.modes import Mode
from tieout.plans.rule import BackfillRule
from tieout.sources.readers import Location, TableLike


@dataclass(frozen=True)
class TablePair:
    """A source, a target and their comparison settings. ``name`` is the report folder name."""

    name: str
    source: TableLike
    target: TableLike
    key: Key
    rules: Sequence[BackfillRule] = ()
    exclude: Sequence[str] = ()
    mode: Mode | str = Mode.STRICT
    num_partitions: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name):
            raise ValueError(f"{self.name!r} cannot be used as the name of a folder")

    @classmethod
    def from_dict(cls, entry: Mapping[str, Any]) -> TablePair:
        """Build a pair from a config entry whose keys, at each level, are dataclass field names."""
        settings = dict(entry)
        for side in ("source", "target"):
            if isinstance(settings.get(side), Mapping):
                settings[side] = Location(**settings[side])
        settings["rules"] = tuple(
            BackfillRule(**rule) for rule in settings.get("rules", ())
        )
        settings["mode"] = Mode(settings.get("mode", Mode.STRICT))
        return cls(**settings)


def read_table_pairs(path: str | os.PathLike) -> list[TablePair]:
    """Read table pairs from a local JSON file."""
    return [
        TablePair.from_dict(entry)
        for entry in json.loads(Path(path).read_text("utf-8"))
    ]
