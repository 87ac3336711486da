"""Configuration for a mastering run."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from kinfold.model import (
    ATTRIBUTE_GROUPS,
    AUTO_MATCH,
    EMAIL_EXACT,
    MATCH_RULES,
    MOST_FREQUENT,
    MOST_RECENT,
    NAME_DOB,
    NO_MATCH,
    PHONE_EXACT,
    PRIORITY_THEN_RECENCY,
    SUSPECT,
)
from kinfold.sources.systems import CRM, ERP, STRIPE, SourceSystem


@dataclass(frozen=True)
class Threshold:
    """A match rule's score, and the minimum scores for auto-matching and for manual review."""

    weight: int
    auto_match_min: int
    suspect_min: int

    @property
    def status(self) -> str:
        """The match status assigned to pairs decided by this rule."""
        if self.weight >= self.auto_match_min:
            return AUTO_MATCH
        return SUSPECT if self.weight >= self.suspect_min else NO_MATCH


# By default, exact email matches merge automatically and the two weaker rules go to review.
DEFAULT_THRESHOLDS = {
    EMAIL_EXACT: Threshold(weight=100, auto_match_min=100, suspect_min=90),
    PHONE_EXACT: Threshold(weight=90, auto_match_min=95, suspect_min=80),
    NAME_DOB: Threshold(weight=80, auto_match_min=90, suspect_min=75),
}

# Default source priorities for survivorship; lower numbers take precedence.
DEFAULT_PRIORITIES = {"CRM": 1, "ERP": 2, "STRIPE": 3}


@dataclass(frozen=True)
class Settings:
    """Source systems, match thresholds and survivorship configuration for a run.

    Attributes:
        sources: The source systems to master.
        thresholds: Thresholds per match rule. An omitted rule scores 0 and never matches.
        priorities: Survivorship priority per source system. Unlisted systems rank last.
        attribute_priorities: Per-attribute overrides of ``priorities``.
        survivorship_rules: Per-attribute overrides of the default rule (priority, then recency).
        survivorship_version: Version recorded in lineage.
        rule_version: Version recorded on match decisions and included in every match ID.
        link_limit: Maximum number of hops from a record to its entity's anchor record.
        id_width: Hex digits in a golden ID. With 12, collisions start at about ten million entities.
        undated_first: Whether values with a null update timestamp rank ahead of timestamped ones.
    """

    sources: tuple[SourceSystem, ...] = (CRM, ERP, STRIPE)
    thresholds: Mapping[str, Threshold] = field(default_factory=DEFAULT_THRESHOLDS.copy)
    priorities: Mapping[str, int] = field(default_factory=DEFAULT_PRIORITIES.copy)
    attribute_priorities: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    survivorship_rules: Mapping[str, str] = field(default_factory=dict)
    survivorship_version: str = "v1"
    rule_version: str = "v1"
    link_limit: int = 3
    id_width: int = 12
    undated_first: bool = False

    def __post_init__(self) -> None:
        if not self.sources or len(set(self.systems)) != len(self.sources):
            raise ValueError(f"Sources must have distinct names, got {self.systems}")
        if self.link_limit < 1:
            raise ValueError(f"link_limit must be at least 1, got {self.link_limit}")
        if not 1 <= self.id_width <= 32:
            raise ValueError(f"id_width must be from 1 to 32, got {self.id_width}")

    @property
    def systems(self) -> list[str]:
        """The sorted source names. This order determines the left and right side of a pair."""
        return sorted(source.name for source in self.sources)

    def status_of(self, rule: str) -> str:
        """Return the match status assigned to pairs decided by ``rule``."""
        if rule not in MATCH_RULES or rule not in self.thresholds:
            return NO_MATCH
        return self.thresholds[rule].status

    def rules_graded(self, status: str) -> list[str]:
        """Return the match rules that produce ``status``, strongest first."""
        return [rule for rule in MATCH_RULES if self.status_of(rule) == status]

    def priorities_for(self, attribute: str) -> dict[str, int]:
        """Return the source priorities for a golden attribute, including any overrides."""
        return {**self.priorities, **self.attribute_priorities.get(attribute, {})}

    def rule_for(self, attribute: str) -> str:
        """Return the survivorship rule for a golden attribute."""
        return self.survivorship_rules.get(attribute, PRIORITY_THEN_RECENCY)

    def with_attribute_rules(
        self, entries: Iterable[Sequence[str | None]]
    ) -> "Settings":
        """Apply ``(attribute group, rule, preferred source)`` entries. Unknown names have no effect."""
        rules = dict(self.survivorship_rules)
        preferred_sources = {}
        for group, rule, source in entries:
            for attribute in ATTRIBUTE_GROUPS.get(group, []):
                preferred_sources[attribute] = source
                if rule in (MOST_RECENT, MOST_FREQUENT):
                    rules[attribute] = rule
        return replace(self, survivorship_rules=rules).preferring(preferred_sources)

    def preferring(self, preferred_sources: Mapping[str, str | None]) -> "Settings":
        """Rank each attribute's preferred source first, preserving the order of the other sources."""
        overrides = dict(self.attribute_priorities)
        for attribute, system in preferred_sources.items():
            if system is not None:
                top_rank = min(self.priorities_for(attribute).values(), default=1)
                overrides[attribute] = {
                    **overrides.get(attribute, {}),
                    system: top_rank - 1,
                }
        return replace(self, attribute_priorities=overrides)

    def with_source(
        self, source: SourceSystem, first_for: tuple[str, ...] = ()
    ) -> "Settings":
        """Add a source that ranks first for the attributes in ``first_for`` and last for the rest."""
        last_rank = max(self.priorities.values(), default=0) + 1
        updated_settings = replace(
            self,
            sources=(*self.sources, source),
            priorities={**self.priorities, source.name: last_rank},
        )
        return updated_settings.preferring(dict.fromkeys(first_for, source.name))


DEFAULT_SETTINGS = Settings()

# The default settings, except that exact phone matches also merge automatically.
PHONE_MERGE_SETTINGS = Settings(
    thresholds={
        **DEFAULT_THRESHOLDS,
        PHONE_EXACT: replace(DEFAULT_THRESHOLDS[PHONE_EXACT], auto_match_min=90),
    }
)
