"""Clinical rule definitions: names, thresholds, severities and the alert messages shown to nurses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds for oxygen saturation (percent) and mean heart rate (bpm). All are exclusive.
LOW_OXYGEN = 90
SEVERE_OXYGEN = 85
SLOW_PULSE, FAST_PULSE = 50, 120
VERY_SLOW_PULSE, VERY_FAST_PULSE = 45, 130

# Higher values are sensor error codes, such as 255 and 127. Rules evaluate them as is; models treat them as invalid.
MAX_PULSE, MAX_OXYGEN = 220, 100

TREND_WINDOW_SECONDS = 10
HEARTBEAT_SECONDS = 60

# Priorities, event types and rule names used in published alerts.
URGENT, WARNING = "URGENT", "WARNING"
OPEN = "INCIDENT_OPEN"
ESCALATED = "INCIDENT_ESCALATED"
HEARTBEAT = "INCIDENT_HEARTBEAT"
RESOLVED = "INCIDENT_RESOLVED"
PLAIN_ALERT = "ALERT"
TREND_RULE = "HEART_RATE_TREND_10S"
RECOVERY_RULE = "PATIENT_RECOVERED"

# Display defaults for missing values.
UNKNOWN = "Unknown"
UNKNOWN_RULE = "UNKNOWN_RULE"
NO_MESSAGE = "No message"

# Ordered from most to least severe. Any other severity has rank 1.
SEVERITY_RANKS = {
    4: ("SEVERE_CRITICAL",),
    3: ("CRITICAL", "HIGH_RISK"),
    2: ("ELEVATED_RISK", "WARNING", "TREND_ALERT"),
}

# SQL predicates over a reading. Neither is ever null.
RECOVERED = "lower(movement_status) <=> 'recovered'"
HAS_SENSOR_CONTACT = "(heart_rate > 0 AND oxygen_level > 0)"


@dataclass(frozen=True)
class Rule:
    """An alert rule. `matches`, `aggravated` and `message` are SQL expressions over a reading's columns."""

    name: str
    subject: str
    matches: str
    severity: str
    message: str
    aggravated: str = "false"
    aggravated_severity: str | None = None

    @property
    def holds(self) -> str:
        """SQL predicate for whether a reading keeps an incident open. A recovery overrides any rule match."""
        return f"({self.matches} AND NOT {RECOVERED})"

    def severity_when(self, is_aggravated: Column) -> Column:
        return F.when(is_aggravated, self.aggravated_severity).otherwise(self.severity)


_ZONE = f"coalesce(location_zone, '{UNKNOWN}')"

OXYGEN = Rule(
    name="VITALS_OXYGEN_LOW",
    subject="Oxygen",
    matches=f"oxygen_level < {LOW_OXYGEN}",
    severity="CRITICAL",
    message=f"printf('Oxygen alert: patient %d in %s has SpO2=%d%%', patient_id, {_ZONE}, oxygen_level)",
    aggravated=f"oxygen_level < {SEVERE_OXYGEN}",
    aggravated_severity="SEVERE_CRITICAL",
)
GEOFENCE = Rule(
    name="GEOFENCE_EXIT_GATE",
    subject="Geofence",
    matches="lower(location_zone) <=> 'exit gate'",
    severity="ELEVATED_RISK",
    message="printf('Geofence breach: patient %d entered Exit Gate (dementia=%s)', patient_id, dementia_flag <=> true)",
    aggravated="dementia_flag <=> true",
    aggravated_severity="HIGH_RISK",
)
FALL = Rule(
    name="FALL_DETECTED",
    subject="Fall",
    matches="lower(movement_status) <=> 'fall detected'",
    severity="CRITICAL",
    message=f"printf('Fall detected for patient %d in %s', patient_id, {_ZONE})",
)

# Rules are applied to each reading in this order.
INCIDENT_RULES = (OXYGEN, GEOFENCE, FALL)

# Without incident tracking, low oxygen has a single severity and a recovery raises a separate alert.
STATELESS_RULES = (
    replace(
        OXYGEN,
        message=f"printf('Critical oxygen event for patient %d in %s: SpO2=%d%%', patient_id, {_ZONE}, oxygen_level)",
        aggravated="false",
    ),
    GEOFENCE,
    FALL,
    Rule(
        name=RECOVERY_RULE,
        subject="Recovery",
        matches=RECOVERED,
        severity="NORMAL",
        message="printf('Patient %d recovered and returned to baseline telemetry', patient_id)",
    ),
)


def by_rule(
    get_value: Callable[[Rule], Column | str | int],
    rules: Sequence[Rule] = INCIDENT_RULES,
) -> Column:
    """Return the result of `get_value` for the rule named in column ``rule``; null if it is not in `rules`."""
    name = F.col("rule")
    return F.coalesce(*(F.when(name == rule.name, get_value(rule)) for rule in rules))


def severity_rank(severity: Column | str) -> Column:
    """Return the rank of a severity (case-insensitive), or 0 for null."""
    name = F.upper(severity)
    rank = F.when(name.isNull(), 0)
    for value, names in SEVERITY_RANKS.items():
        rank = rank.when(name.isin(*names), value)
    return rank.otherwise(1)


def is_urgent(priority: Column | str = "priority") -> Column:
    """Check for `URGENT`, ignoring case but not whitespace. Any other priority, including null, is a warning."""
    return F.upper(priority).eqNullSafe(URGENT)


def is_abnormal_pulse(mean: Column) -> Column:
    return ~mean.between(SLOW_PULSE, FAST_PULSE)


def pulse_priority(mean: Column) -> Column:
    """Return the alert priority for an abnormal mean heart rate."""
    return F.when(mean.between(VERY_SLOW_PULSE, VERY_FAST_PULSE), WARNING).otherwise(
        URGENT
    )
