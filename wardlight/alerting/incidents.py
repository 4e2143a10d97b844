"""Incident tracking: emit one open event, periodic heartbeats and one resolution instead of an alert per reading.

An incident is open after a reading if and only if its rule holds for that reading. Opens and resolutions are
therefore derived from adjacent readings, and escalations from a running maximum. Only heartbeats depend on each
other sequentially. No step needs all rows of a patient, or even of an incident, in a single task, and only the first
shuffle includes normal readings.

Batch and streaming jobs share this code: each micro-batch passes in the incidents left open by the previous one.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.functions.clock import MICROS_PER_SECOND
from wardlight.functions.rules import INCIDENT_RULES, Rule, by_rule, severity_rank
from wardlight.functions.text import stable_id, zone_name
from wardlight.operators.pacing import throttle_timestamps
from wardlight.operators.ranking import top_n_per_group
from wardlight.operators.timeline import BY_ARRIVAL, SLICE, Timeline
from wardlight.scratch import checkpointed
from wardlight.sources.stores import DELETED

OPEN_INCIDENT = {
    "patient_id": "bigint",
    "rule": "string",
    "open_seq": "bigint",
    "incident_key": "string",
    "severity": "string",
    "started_at": "timestamp",
    "heartbeats": "bigint",
    "last_heartbeat_at": "timestamp",
    "last_seen_at": "timestamp",
    # Set only on incidents taken over from another detector.
    "inherited_id": "string",
}
OPEN_INCIDENT_KEY = ("patient_id", "rule")

# Columns that uniquely identify an incident in the steps produced by `IncidentTracker`.
INCIDENT = ("patient_id", "rule", "open_seq")

DESCRIBED_FROM = ("oxygen_level", "location_zone", "movement_status", "dementia_flag")

_RULE_NAMES = "array(" + ", ".join(f"'{rule.name}'" for rule in INCIDENT_RULES) + ")"
_MAY_ESCALATE = "holds AND held AND (resumes OR aggravated AND NOT was_aggravated)"
_BEFORE_ALL_READINGS = "TIMESTAMP '0001-01-01 00:00:00Z'"


def _rule_bitmask_sql(predicate: Callable[[Rule], str]) -> str:
    """Build SQL for a bitmask with one bit per incident rule, set when the rule's `predicate` is true."""
    return " + ".join(
        f"if({predicate(rule)}, {1 << bit}, 0)"
        for bit, rule in enumerate(INCIDENT_RULES)
    )


def _incident_key() -> Column:
    zone = F.translate(
        zone_name(F.coalesce("location_zone", F.lit(rules.UNKNOWN))), " ", "_"
    )
    return F.concat_ws("|", "patient_id", "rule", zone)


@dataclass(frozen=True)
class IncidentTracker:
    """Evaluates the incident rules in `timeline` order. The heartbeat interval is at least one second."""

    timeline: Timeline = BY_ARRIVAL
    heartbeat_seconds: int = rules.HEARTBEAT_SECONDS

    @property
    def per_rule(self) -> Timeline:
        """The timeline keyed by patient and rule, for use with the output of `steps`."""
        return replace(self.timeline, keys=("patient_id", "rule"))

    def steps(
        self,
        readings: DataFrame,
        *context_cols: str,
        still_open: DataFrame | None = None,
        sliced: bool = False,
    ) -> DataFrame:
        """Return one row per reading and ``rule`` that matches the current (``holds``) or previous (``held``) reading.

        Rows include the timeline's ordering columns, the reading's `context_cols` and, if `sliced`, its slice.
        ``aggravated`` and ``follows_aggravated`` indicate whether the current and previous readings meet the rule's
        higher severity. ``resumes`` marks the first reading after an incident is restored from `still_open`.
        """
        time_col = self.timeline.time
        passthrough_cols = list(
            dict.fromkeys(("patient_id", *self.timeline.order, *context_cols))
        )
        flagged_df = readings.selectExpr(
            *passthrough_cols,
            f"{_rule_bitmask_sql(lambda rule: rule.holds)} AS holding",
            f"{_rule_bitmask_sql(lambda rule: rule.aggravated)} AS aggravating",
        )
        if still_open is not None:
            flagged_df = flagged_df.unionByName(
                self._stand_ins(still_open), allowMissingColumns=True
            )
            passthrough_cols.append("resumed")
        affects_incident = F.expr("holding > 0 OR previous.holding > 0")
        previous_mask = "coalesce(previous.holding, 0)"
        # Rules apply in order: this rule and earlier ones reflect the current reading, later ones the previous reading.
        applied_mask = "((2 << rule_order) - 1)"
        return (
            self.timeline.with_previous(
                flagged_df, ["holding", "aggravating"], affects_incident, sliced
            )
            .selectExpr("*", f"posexplode({_RULE_NAMES}) AS (rule_order, rule)")
            .selectExpr(
                *passthrough_cols,
                *([SLICE] if sliced else []),
                "rule",
                "getbit(holding, rule_order) = 1 AS holds",
                f"getbit({previous_mask}, rule_order) = 1 AS held",
                "getbit(holding & aggravating, rule_order) = 1 AS aggravated",
                "getbit(previous.holding & previous.aggravating, rule_order) = 1 AS follows_aggravated",
                f"coalesce(previous.{time_col} < {time_col}, false) AS clock_moved",
                "previous IS NOT NULL AND previous.seq IS NULL AS resumes",
                f"bit_count((holding & {applied_mask}) | ({previous_mask} & ~{applied_mask})) AS active_incident_count",
            )
            .filter("holds OR held")
        )

    def _stand_ins(self, still_open: DataFrame) -> DataFrame:
        """Build one placeholder reading per patient that sorts first and restores their open incidents.

        Placeholders have no ``seq``, so they produce no events.
        """
        rule_mask = _rule_bitmask_sql(lambda rule: f"rule = '{rule.name}'")
        incident_sql = (
            "struct(open_seq, incident_key, started_at, heartbeats, last_heartbeat_at, inherited_id,"
            " severity AS resumed_severity)"
        )
        return still_open.groupBy("patient_id").agg(
            F.expr(f"{_BEFORE_ALL_READINGS} AS {self.timeline.time}"),
            F.expr(f"bit_or({rule_mask}) AS holding"),
            F.expr("0 AS aggravating"),
            F.expr(
                f"map_from_entries(collect_list(struct(rule, {incident_sql}))) AS resumed"
            ),
        )

    def identified_steps(
        self,
        readings: DataFrame,
        *context_cols: str,
        still_open: DataFrame | None = None,
        keep: str = "true",
    ) -> DataFrame:
        """Return `steps` with each incident's state as of when it was opened or resumed.

        ``was_aggravated`` indicates whether an earlier reading since then met the rule's higher severity.
        Only rows matching the `keep` predicate are checkpointed and returned.
        """
        time_col = self.timeline.time
        steps_df = checkpointed(
            self.steps(
                readings,
                "location_zone",
                *context_cols,
                still_open=still_open,
                sliced=True,
            )
        )
        incident = F.struct(
            F.expr("seq AS open_seq"),
            _incident_key().alias("incident_key"),
            F.expr(f"{time_col} AS started_at"),
            F.expr("0L AS heartbeats"),
            F.expr(f"{time_col} AS last_heartbeat_at"),
            F.expr("string(NULL) AS inherited_id"),
            F.expr("string(NULL) AS resumed_severity"),
        )
        if still_open is not None:
            incident = F.coalesce(F.expr("try_element_at(resumed, rule)"), incident)
        sort_key = F.struct(*self.timeline.order)
        open_marker = F.struct(sort_key.alias("position"), incident.alias("incident"))
        running_aggs = {
            "opening": (F.max, F.when(~F.col("held"), open_marker)),
            "aggravation": (F.max, F.when(F.col("follows_aggravated"), sort_key)),
        }
        return checkpointed(
            self.per_rule.running(steps_df, running_aggs)
            .selectExpr(
                "*",
                "opening.incident.*",
                "coalesce(aggravation > opening.position, false) AS was_aggravated",
            )
            .drop("opening", "aggravation", "follows_aggravated", "resumed")
            .filter(keep)
        )

    def track(
        self,
        readings: DataFrame,
        *context_cols: str,
        still_open: DataFrame | None = None,
    ) -> DataFrame:
        """Return `identified_steps` with heartbeats flagged in ``reminds``, for `build_events` and `get_net_changes`.

        Without `still_open`, no state is carried forward, so steps that cannot produce events are filtered out.
        """
        time_col = self.timeline.time
        interval = str(max(self.heartbeat_seconds, 1) * MICROS_PER_SECOND)
        is_heartbeat_candidate = f"holds AND held AND clock_moved AND unix_micros({time_col}) - unix_micros(last_heartbeat_at) >= {interval}"
        step_filter = (
            f"holds != held OR {_MAY_ESCALATE} OR {is_heartbeat_candidate}"
            if still_open is None
            else "true"
        )
        steps_df = self.identified_steps(
            readings, *context_cols, still_open=still_open, keep=step_filter
        )
        candidates_df = steps_df.filter(is_heartbeat_candidate)
        heartbeats_df = throttle_timestamps(
            candidates_df, INCIDENT, time_col, "last_heartbeat_at", interval
        )
        # An incident has one candidate per timestamp, so this join has no hot key even if time does not advance.
        flagged_df = candidates_df.join(
            heartbeats_df.withColumn("reminds", F.lit(True)).hint("merge"),
            [*INCIDENT, time_col],
            "left",
        )
        return flagged_df.unionByName(
            steps_df.filter(f"NOT ({is_heartbeat_candidate})"), allowMissingColumns=True
        ).withColumns(
            {"reminds": F.isnotnull("reminds"), "detected_at": F.col(time_col)}
        )


def _apply_resumed_severity_floor(severity: Column) -> Column:
    """Return `severity`, or ``resumed_severity`` if the incident was resumed at an equal or higher rank."""
    exceeds_floor = F.isnull("resumed_severity") | (
        severity_rank(severity) > severity_rank("resumed_severity")
    )
    return F.when(exceeds_floor, severity).otherwise(F.col("resumed_severity"))


def _with_severity(steps: DataFrame, aggravated: str) -> DataFrame:
    severity_df = steps.withColumn(
        "severity", by_rule(lambda rule: rule.severity_when(F.expr(aggravated)))
    )
    return severity_df.withColumn(
        "severity", _apply_resumed_severity_floor(F.col("severity"))
    )


def build_events(tracked_df: DataFrame) -> DataFrame:
    """Return one row per open, escalation, heartbeat and resolution, with ``incident_event_type`` and ``severity``.

    Severity is the incident's running maximum and never decreases until a resolution resets it to NORMAL.
    """
    event_conditions = {
        rules.OPEN: "NOT held",
        rules.ESCALATED: f"{_MAY_ESCALATE} AND NOT severity <=> resumed_severity",
        rules.HEARTBEAT: "reminds",
        rules.RESOLVED: "NOT holds",
    }
    types_sql = ", ".join(
        f"if({condition}, '{event_type}', NULL)"
        for event_type, condition in event_conditions.items()
    )
    return (
        _with_severity(
            tracked_df.filter("seq IS NOT NULL"), "aggravated OR was_aggravated"
        )
        .selectExpr(
            "*",
            "started_at AS incident_started_at",
            f"explode(array({types_sql})) AS incident_event_type",
        )
        .filter("incident_event_type IS NOT NULL")
        .withColumns(
            {
                "severity": F.expr("if(holds, severity, 'NORMAL')"),
                "priority": F.lit(rules.URGENT),
            }
        )
    )


def with_event_details(incident_events: DataFrame) -> DataFrame:
    """Add ``message``, ``incident_id`` and ``dedup_key``. The input must include the `DESCRIBED_FROM` columns."""
    event_type = F.col("incident_event_type")
    rule_message = by_rule(lambda rule: F.expr(rule.message))
    base_severity = _apply_resumed_severity_floor(by_rule(lambda rule: rule.severity))
    previous_severity = F.when(F.col("resumes"), F.col("resumed_severity")).otherwise(
        base_severity
    )
    escalation_prefix = F.format_string(
        "Severity escalated from %s to %s. ", previous_severity, "severity"
    )
    message = (
        F.when(event_type == rules.OPEN, rule_message)
        .when(event_type == rules.ESCALATED, F.concat(escalation_prefix, rule_message))
        .when(
            event_type == rules.HEARTBEAT,
            F.concat(F.lit("Incident still active. "), rule_message),
        )
        .when(
            F.expr(rules.RECOVERED),
            by_rule(
                lambda rule: f"Patient recovered. {rule.subject} incident resolved."
            ),
        )
        .otherwise("Patient returned to normal for this rule")
    )
    incident_id = F.coalesce(
        "inherited_id", stable_id(*INCIDENT, F.unix_micros("started_at"))
    )
    return incident_events.withColumns(
        {
            "message": message,
            "incident_id": incident_id,
            "dedup_key": F.concat_ws("|", "incident_key", incident_id),
        }
    )


def get_net_changes(tracked_df: DataFrame) -> DataFrame:
    """Return net changes to the open incidents table: one `OPEN_INCIDENT` upsert or delete per patient and rule.

    Patients with no readings produce no changes, so missing data never closes an incident.
    """
    changes_df = (
        tracked_df.groupBy(
            *INCIDENT, "incident_key", "started_at", "inherited_id", "resumed_severity"
        )
        .agg(
            F.expr("count(seq) AS readings"),
            F.expr(f"bool_or(NOT holds) AS {DELETED}"),
            F.expr("bool_or(aggravated) AS aggravated"),
            F.expr("max(heartbeats) + count_if(reminds) AS heartbeats"),
            F.expr(
                "max(if(reminds, detected_at, last_heartbeat_at)) AS last_heartbeat_at"
            ),
            F.expr("max(detected_at) AS last_seen_at"),
        )
        .filter("readings > 0")
    )
    latest_df = top_n_per_group(
        changes_df, OPEN_INCIDENT_KEY, [DELETED, "open_seq"], 1, "_nth"
    )
    return _with_severity(latest_df, "aggravated").selectExpr(*OPEN_INCIDENT, DELETED)
