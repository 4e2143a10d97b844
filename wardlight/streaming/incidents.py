"""Streaming jobs over published alerts: the incident table, suspected fainting and overdue incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting.registry import with_profile
from wardlight.functions.clock import period_number, plus_seconds, seconds_between
from wardlight.functions.rules import FALL, OPEN, OXYGEN, RESOLVED, Rule
from wardlight.schemas import PUBLISHED_INCIDENT
from wardlight.scratch import checkpointed
from wardlight.sources.stores import AppendLog, KeyedTable, Snapshot
from wardlight.streaming.runner import Runner, run_concurrently


class IncidentUpsertJob:
    """Upserts one current row per incident into `table`, tolerating out-of-order and duplicate events.

    There is no watermark, so the state store retains every alert ID and incident indefinitely.
    """

    COLUMNS = {
        **PUBLISHED_INCIDENT,
        "opened_at": "timestamp",
        "resolved_at": "timestamp",
        "alerts": "bigint",
        "last_event_type": "string",
        "last_severity": "string",
        "home_zone": "string",
    }

    def __init__(self, registry: DataFrame, path: str):
        self.table = KeyedTable(
            registry.sparkSession, path, self.COLUMNS, list(PUBLISHED_INCIDENT)
        )
        self._registry = registry

    def start(self, alerts: DataFrame, runner: Runner) -> StreamingQuery:
        incidents = (
            alerts.filter("incident_id IS NOT NULL")
            .select(
                "alert_id",
                *PUBLISHED_INCIDENT,
                "detected_at",
                "incident_event_type",
                "severity",
            )
            .dropDuplicates(["alert_id"])
            .groupBy(*PUBLISHED_INCIDENT)
            .agg(
                F.expr(
                    f"min(if(incident_event_type = '{OPEN}', detected_at, NULL)) AS opened_at"
                ),
                F.expr(
                    f"min(if(incident_event_type = '{RESOLVED}', detected_at, NULL)) AS resolved_at"
                ),
                F.count("*").alias("alerts"),
                F.max(
                    F.struct(
                        "detected_at", "alert_id", "incident_event_type", "severity"
                    )
                ).alias("last"),
            )
            .selectExpr(
                "*",
                "last.incident_event_type AS last_event_type",
                "last.severity AS last_severity",
            )
        )
        return runner.each_update(incidents, self._upsert)

    def _upsert(self, updates: DataFrame, label: str) -> None:
        self.table.merge(with_profile(updates, self._registry, "home_zone"), label)


def detect_falls_after_low_oxygen(
    alerts: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Return a stream joining each fall to the patient's oxygen incidents opened up to `within_seconds` before it.

    Alerts must arrive in ``detected_at`` order. The join key includes a time bucket, so a patient with flapping
    oxygen alerts is spread across state partitions, and state is evicted as soon as no fall can match it.
    """

    def select_open_events(rule: Rule) -> DataFrame:
        # Every alert must advance the watermark. A plain filter would be pushed below it, but a generator is not.
        is_open_event = F.expr(
            f"incident_event_type = '{OPEN}' AND rule = '{rule.name}'"
        )
        period = F.explode(
            F.when(is_open_event, F.array(period_number("detected_at", within_seconds)))
        )
        return (
            alerts.withWatermark("detected_at", "1 second")
            .select(
                "alert_id",
                "patient_id",
                "detected_at",
                "oxygen_level",
                period.alias("period"),
            )
            .dropDuplicates(["alert_id", "detected_at"])
        )

    falls = select_open_events(FALL).selectExpr(
        "patient_id", "period", "alert_id AS fall_alert_id", "detected_at AS fell_at"
    )
    low_oxygen = select_open_events(OXYGEN).selectExpr(
        "patient_id AS low_patient_id",
        "explode(array(period, period + 1)) AS reached_period",
        "alert_id AS oxygen_alert_id",
        "detected_at AS low_at",
        "oxygen_level",
    )
    in_time_range = F.expr(
        f"fell_at >= low_at AND fell_at <= low_at + INTERVAL {within_seconds} SECONDS"
    )
    keys_match = F.expr("patient_id = low_patient_id AND period = reached_period")
    return falls.join(low_oxygen, keys_match & in_time_range).select(
        "fall_alert_id",
        "oxygen_alert_id",
        "patient_id",
        "fell_at",
        seconds_between("low_at", "fell_at").alias("gap_seconds"),
        "oxygen_level",
    )


class OverdueIncidentJob:
    """Appends to `calls` each incident that is not resolved within `timeout_seconds` of its first open event.

    Alerts must arrive in ``detected_at`` order. Every alert advances event time, so an incident can time out without
    further events of its own. The state store retains each incident's first open time, so a repeated open event does
    not reset the deadline. Open and resolved events from the last `timeout_seconds` are buffered in a small table.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout_seconds: int = 300):
        call_schema = {
            **PUBLISHED_INCIDENT,
            "opened_at": "timestamp",
            "due_at": "timestamp",
        }
        span_schema = {
            **PUBLISHED_INCIDENT,
            "resolved_at": "timestamp",
            "first_at": "timestamp",
            "last_at": "timestamp",
        }
        self.calls = AppendLog(spark, f"{folder}/calls", call_schema)
        self._waiting = Snapshot(spark, f"{folder}/waiting", span_schema)
        self._seconds = timeout_seconds

    def start(self, alerts: DataFrame, runner: Runner) -> StreamingQuery:
        # Alerts that neither open nor resolve an incident share a null grouping key and only advance event time.
        is_open_or_resolved = f"incident_id IS NOT NULL AND incident_event_type IN ('{OPEN}', '{RESOLVED}')"
        events = alerts.selectExpr(
            *(
                f"if({is_open_or_resolved}, {name}, NULL) AS {name}"
                for name in PUBLISHED_INCIDENT
            ),
            f"if({is_open_or_resolved} AND incident_event_type = '{RESOLVED}', detected_at, NULL) AS resolved_at",
            "detected_at AS first_at",
            "detected_at AS last_at",
        )
        return runner.each_update(self._spans(events), self._call_overdue)

    @staticmethod
    def _spans(events: DataFrame) -> DataFrame:
        return events.groupBy(*PUBLISHED_INCIDENT, "resolved_at").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )

    def _call_overdue(self, updates: DataFrame, label: str) -> None:
        buffered = self._waiting.read(before=label)
        spans = checkpointed(self._spans(updates.unionByName(buffered)))
        previous_max_ts, max_ts = (
            df.agg(F.max("last_at")).scalar() for df in (buffered, spans)
        )
        due_at = plus_seconds("first_at", self._seconds)
        newly_due = spans.filter(
            "incident_id IS NOT NULL AND resolved_at IS NULL"
        ).filter((due_at < max_ts) & ~(due_at < previous_max_ts).eqNullSafe(True))
        candidates = newly_due.select(
            *PUBLISHED_INCIDENT,
            F.col("first_at").alias("opened_at"),
            due_at.alias("due_at"),
        )
        resolved_in_time = (
            spans.join(candidates, list(PUBLISHED_INCIDENT))
            .filter("resolved_at BETWEEN opened_at AND due_at")
            .select(*PUBLISHED_INCIDENT)
            .distinct()
        )
        overdue = candidates.join(resolved_in_time, list(PUBLISHED_INCIDENT), "anti")
        recent_spans = spans.filter(plus_seconds("last_at", self._seconds) >= max_ts)
        run_concurrently(
            updates.sparkSession,
            lambda: self.calls.append(overdue, label),
            lambda: self._waiting.replace(recent_spans, label),
        )
