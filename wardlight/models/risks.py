"""Risk models trained on published alerts. The last week of alerts is held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.alerting.records import deduplicate_alerts
from wardlight.functions.clock import DAY, MICROS_PER_SECOND, micros_between
from wardlight.functions.rules import (
    ESCALATED,
    FALL,
    OPEN,
    OXYGEN,
    SEVERE_OXYGEN,
    TREND_RULE,
)
from wardlight.models.training import RiskModel
from wardlight.schemas import PUBLISHED_INCIDENT
from wardlight.scratch import checkpointed

_WEEK_MICROS = 7 * DAY * MICROS_PER_SECOND

ESCALATION_RISK = RiskModel(
    [
        f"least(greatest(oxygen_level, {SEVERE_OXYGEN - 1}), 90) - 87",
        "if(heart_rate BETWEEN 1 AND 220, heart_rate - 85, NULL)",
    ]
)

# Frailty raises fall risk; other alerts and a low baseline oxygen level are proxies for frailty.
FALL_RISK = RiskModel(
    [
        "ln(1 + recent_falls)",
        "ln(1 + other_incidents)",
        "ln(1 + trend_alerts)",
        "least(greatest(baseline_oxygen_level, 85), 100) - 96",
    ]
)


def _with_age(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``age``: the microseconds from each row's detection time to the latest detection time in `alerts`."""
    return df.withColumn(
        "age", micros_between("detected_at", alerts.agg(F.max("detected_at")).scalar())
    )


def predict_escalation_risk(alerts: DataFrame, model_path: str) -> DataFrame:
    """Predict the escalation probability of each oxygen incident that opens as CRITICAL, from its opening vitals.

    Saves the model and scores with the saved copy.
    """
    oxygen_alerts = alerts.filter(f"rule = '{OXYGEN.name}' AND incident_id IS NOT NULL")
    open_events = oxygen_alerts.filter(
        f"incident_event_type = '{OPEN}' AND severity = '{OXYGEN.severity}'"
    )
    escalations = oxygen_alerts.filter(
        f"incident_event_type = '{ESCALATED}'"
    ).selectExpr(*PUBLISHED_INCIDENT, "true AS label")
    examples = checkpointed(
        _with_age(
            deduplicate_alerts(
                open_events,
                *PUBLISHED_INCIDENT,
                "detected_at",
                "oxygen_level",
                "heart_rate",
            ),
            alerts,
        )
        .join(escalations.distinct(), list(PUBLISHED_INCIDENT), "left")
        .withColumns(
            {"label": F.isnotnull("label"), "is_test": F.col("age") < _WEEK_MICROS}
        )
    )
    ESCALATION_RISK.train(examples.filter("NOT is_test"), model_path)
    return ESCALATION_RISK.score(examples, model_path).select(
        "alert_id", "patient_id", "label", "is_test", "score"
    )


def predict_fall_risk(
    alerts: DataFrame, registry: DataFrame, model_path: str
) -> DataFrame:
    """Predict each registered patient's probability of a fall in the last week, from the preceding two weeks.

    Training uses the same windows shifted one week earlier, to avoid leakage from the predicted week. Saves the
    model and scores with the saved copy.
    """
    is_fall = f"rule = '{FALL.name}'"

    def aggregate_as_of(weeks_ago: int) -> Column:
        cutoff = weeks_ago * _WEEK_MICROS
        in_lookback = f"age >= {cutoff} AND age < {cutoff + 2 * _WEEK_MICROS}"
        return F.struct(
            F.expr(f"count_if({in_lookback} AND {is_fall}) AS recent_falls"),
            F.expr(
                f"count_if({in_lookback} AND NOT {is_fall} AND rule != '{TREND_RULE}') AS other_incidents"
            ),
            F.expr(
                f"count_if({in_lookback} AND rule = '{TREND_RULE}') AS trend_alerts"
            ),
            F.expr(
                f"bool_or({is_fall} AND age < {cutoff} AND age >= {cutoff - _WEEK_MICROS}) AS label"
            ),
        )

    onsets = alerts.filter(f"incident_event_type = '{OPEN}' OR rule = '{TREND_RULE}'")
    snapshots = (
        _with_age(
            deduplicate_alerts(onsets, "patient_id", "rule", "detected_at"), alerts
        )
        .groupBy("patient_id")
        .agg(aggregate_as_of(2).alias("past"), aggregate_as_of(1).alias("now"))
    )
    profile_cols = ["patient_id", "baseline_oxygen_level"]
    patients = checkpointed(
        registry.select(*profile_cols).join(snapshots, "patient_id", "left")
    )

    def build_examples(snapshot_col: str) -> DataFrame:
        return (
            patients.select(*profile_cols, f"{snapshot_col}.*").fillna(0).fillna(False)
        )

    FALL_RISK.train(build_examples("past"), model_path)
    return FALL_RISK.score(build_examples("now"), model_path).select(
        "patient_id", "recent_falls", "label", "score"
    )
