"""Laboratory-specific configuration: country, lab marker and lineage groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Lineage families reported as a single group, mapping each label to its glob patterns.
LINEAGE_GROUPS = {
    "BA.1.*": ("BA.1", "BA.1.*"),
    "BA.5.*": ("BA.5", "BA.5.*"),
    "XBB.*": ("XBB", "XBB.*"),
    "BQ.1.*": ("BQ.1", "BQ.1.*"),
    "B.1.617.2 + AY.*": ("AY.*", "B.1.617.2"),
}

# The label under which rare lineages are grouped ("Other").
RARE_LABEL = "Другое"

# The value the lineage caller emits when it cannot assign a lineage.
UNASSIGNED = "Unassigned"


@dataclass(frozen=True)
class Site:
    """Site-specific settings for sample enrichment.

    Attributes:
        country: The country whose virus names contain a region code.
        region_override: A region matched by name in the location instead of by region code.
        lab_marker: Substring of the virus name that identifies the laboratory's own samples.
        lineage_groups: Maps group labels to glob patterns; the first matching group is used.
    """

    country: str = "Russia"
    region_override: str | None = "Crimea"
    lab_marker: str = "-OWN-"
    lineage_groups: Mapping[str, Sequence[str]] = field(
        default_factory=LINEAGE_GROUPS.copy
    )


DEFAULT_SITE = Site()
