"""Configuration that maps each registry's sheet to the common registry table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

from varitide.sources.sheets import SheetLayout


@dataclass(frozen=True)
class SourceScheme:
    """Read options and column mappings for a single source.

    Attributes:
        read: The table's location in the workbook and the columns to read.
        concat: Maps each new column to the sheet columns to concatenate, separated by spaces.
        rename: Maps sheet or concatenated column names to their names in the common table.
    """

    read: SheetLayout
    concat: Mapping[str, Sequence[str]]
    rename: Mapping[str, str]


@dataclass(frozen=True)
class RegistryScheme:
    """The common table's columns, the date columns to repair, and the per-source mappings."""

    columns: Sequence[str]
    date_columns: Sequence[str]
    sources: Mapping[str, SourceScheme]

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> RegistryScheme:
        """Build a scheme from a mapping with the same structure as `STANDARD_SETTINGS`."""
        sources = {}
        for source_id, source in settings["tables"].items():
            unknown_options = set(source["read"]) - {
                field.name for field in fields(SheetLayout)
            }
            if unknown_options:
                raise ValueError(
                    f"source {source_id} has unknown read option(s) {sorted(unknown_options)}"
                )
            layout = SheetLayout(**{"usecols": None, **source["read"]})
            sources[source_id] = SourceScheme(
                layout, source.get("concat") or {}, source.get("rename") or {}
            )
        return cls(
            tuple(settings["columns"]), tuple(settings.get("fix-dates") or ()), sources
        )

    @classmethod
    def from_file(cls, path: str | Path) -> RegistryScheme:
        """Load a scheme from JSON, or from YAML if PyYAML is installed."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"install PyYAML to read {path}, or give it as .json"
            ) from error
        return cls.from_mapping(yaml.safe_load(text))

    def source(self, source_id: str) -> SourceScheme:
        if source_id not in self.sources:
            raise ValueError(
                f"the scheme has no source {source_id!r}, only {list(self.sources)}"
            )
        return self.sources[source_id]


STANDARD_SETTINGS = {
    "columns": [
        "source_id",
        "sample_id",
        "full_name",
        "address",
        "birth",
        "sampled_on",
        "test_result",
    ],
    "fix-dates": ["birth", "sampled_on"],
    "tables": {
        "gz": {
            "read": {
                "sheet_name": "Data",
                "usecols": [
                    "sample_no",
                    "last_name",
                    "first_name",
                    "city",
                    "street",
                    "born",
                    "taken",
                ],
            },
            "concat": {
                "full_name": ["last_name", "first_name"],
                "address": ["city", "street"],
            },
            "rename": {
                "sample_no": "sample_id",
                "born": "birth",
                "taken": "sampled_on",
            },
        },
        "pcr_21-22": {
            "read": {
                "sheet_name": "Data",
                "skiprows": [0, 1],
                "usecols": [
                    "lab_code",
                    "patient",
                    "home_address",
                    "age_or_birth",
                    "swab_date",
                    "outcome",
                ],
            },
            "rename": {
                "lab_code": "sample_id",
                "patient": "full_name",
                "home_address": "address",
                "age_or_birth": "birth",
                "swab_date": "sampled_on",
                "outcome": "test_result",
            },
        },
        "pcr_22-23": {
            "read": {
                "sheet_name": "Data",
                "usecols": [
                    "specimen",
                    "surname",
                    "given_name",
                    "middle_name",
                    "residence",
                    "birth_entry",
                    "sampled_at",
                    "detected",
                ],
            },
            "concat": {"full_name": ["surname", "given_name", "middle_name"]},
            "rename": {
                "specimen": "sample_id",
                "residence": "address",
                "birth_entry": "birth",
                "sampled_at": "sampled_on",
                "detected": "test_result",
            },
        },
    },
}

STANDARD_SCHEME = RegistryScheme.from_mapping(STANDARD_SETTINGS)
