"""Validation rules that an event must pass to enter the clean table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.text import is_not_blank
from eventweir.functions.times import SCHEMA_TIME, TIME_FORMATS, TimeFormat
from eventweir.schema import EVENT_NAMES, PLATFORMS, SCHEMA_VERSION


@dataclass(frozen=True)
class EventContract:
    """Data contract for event producers. The defaults match version 1 of the event schema.

    `extra_rules` maps rule names to SQL predicates, such as `{"real_user": "user_id > 0"}`.
    Cleaning enforces these rules, and audits, failure rates and quarantines report them by name.
    """

    event_names: Sequence[str] = EVENT_NAMES
    platforms: Sequence[str] = PLATFORMS
    versions: Sequence[int] = (SCHEMA_VERSION,)
    time_formats: Sequence[TimeFormat] = (SCHEMA_TIME,)
    extra_rules: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "EventContract":
        """Parse a contract from a JSON object of overrides, with time formats given by name."""
        overrides = json.loads(text)
        if "time_formats" in overrides:
            overrides["time_formats"] = [
                TIME_FORMATS[name] for name in overrides["time_formats"]
            ]
        return cls(**overrides)

    def rules(self) -> dict[str, Column]:
        """Return each rule's predicate over standardized events. Null counts as a failure."""
        return {
            "require_event_id": is_not_blank("event_id"),
            "require_event_ts": F.isnotnull("event_ts"),
            "require_user_id": F.isnotnull("user_id"),
            "require_session_id": is_not_blank("session_id"),
            "require_schema_version": F.col("schema_version").isin(*self.versions),
            "allow_event_names": F.col("event_name").isin(*self.event_names),
            "allow_platforms": F.col("platform").isin(*self.platforms),
            **{name: F.expr(condition) for name, condition in self.extra_rules.items()},
        }

    def is_valid(self, waived: Sequence[str] = ()) -> Column:
        """Return a non-null predicate that is true if every rule not in `waived` passes."""
        enforced_rules = (
            rule for name, rule in self.rules().items() if name not in waived
        )
        return F.coalesce(reduce(and_, enforced_rules), F.lit(False))

    def failures(self) -> dict[str, Column]:
        """Return a non-null failure flag for each rule."""
        return {name: ~rule.eqNullSafe(True) for name, rule in self.rules().items()}


DEFAULT_CONTRACT = EventContract()


def reason_list(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions into a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def validate_events(
    events: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Keep the standardized events that pass every rule."""
    return events.filter(reduce(and_, contract.rules().values()))


def apply_rule(
    events: DataFrame, rule_name: str, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Keep the standardized events that pass the named rule, ignoring all other rules."""
    return events.filter(contract.rules()[rule_name])
