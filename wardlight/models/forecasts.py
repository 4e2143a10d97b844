"""Patient vital sign forecasts. Features use only the current window and the preceding minutes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardlight.functions.clock import DAY, MINUTE, period_start
from wardlight.functions.rules import LOW_OXYGEN, MAX_OXYGEN, MAX_PULSE
from wardlight.models.training import ChangeModel, RiskModel
from wardlight.operators.grid import with_bounded_window
from wardlight.reports.vitals import SLOT_SECONDS, aggregate_slots
from wardlight.scratch import checkpointed

# Sensor error codes count toward labels, but are nulled out in features because they have no predictive value.
_VALID_PULSE = f"if(heart_rate <= {MAX_PULSE}, heart_rate, NULL)"
_VALID_OXYGEN = f"if(oxygen_level <= {MAX_OXYGEN}, oxygen_level, NULL)"

_RECENT_SECONDS = 3 * SLOT_SECONDS
_BASELINE_SECONDS = 5 * MINUTE

LOW_OXYGEN_RISK = RiskModel(
    [
        "oxygen - 96",
        "greatest(95 - oxygen, 0)",
        "greatest(93 - oxygen, 0)",
        "last_oxygen - oxygen",
        "oxygen - recent_oxygen",
        "oxygen - usual_oxygen",
        f"int(lowest_lately < {LOW_OXYGEN})",
        "pulse - 75",
        "pulse - usual_pulse",
    ]
)

NEXT_HEART_RATE = ChangeModel(
    [
        "coalesce(pulse, recent_pulse, usual_pulse, 75) - heart_rate",
        "last_pulse - pulse",
        "recent_pulse - pulse",
        "usual_pulse - pulse",
        "pulse - 75",
    ],
    baseline="heart_rate",
    target="actual",
)


def _build_feature_windows(readings: DataFrame) -> DataFrame:
    """Build features and targets per patient and ten-second window. ``is_test`` marks the last ingestion day."""
    slot_aggregates = aggregate_slots(
        readings,
        F.expr(f"avg({_VALID_PULSE}) AS pulse"),
        F.expr(f"avg({_VALID_OXYGEN}) AS oxygen"),
        F.expr(
            f"max(struct(event_time, seq, {_VALID_PULSE} AS last_pulse, {_VALID_OXYGEN} AS last_oxygen)) AS last"
        ),
        F.min("oxygen_level").alias("lowest"),
    )

    def build_rolling_columns(window: WindowSpec) -> Mapping[str, Column]:
        recent = window.rangeBetween(-_RECENT_SECONDS, -1)
        baseline = window.rangeBetween(-_BASELINE_SECONDS, -1)
        return {
            **{
                f"recent_{vital}": F.avg(vital).over(recent)
                for vital in ("pulse", "oxygen")
            },
            **{
                f"usual_{vital}": F.avg(vital).over(baseline)
                for vital in ("pulse", "oxygen")
            },
            "lowest_lately": F.min("lowest").over(baseline),
            "lowest_soon": F.min("lowest").over(window.rangeBetween(1, MINUTE)),
            "actual": F.max("heart_rate").over(window.rangeBetween(1, SLOT_SECONDS)),
        }

    last_day = readings.agg(period_start(F.max("ingest_ts"), DAY)).scalar()
    features = with_bounded_window(
        slot_aggregates,
        ["patient_id"],
        "slot_start",
        build_rolling_columns,
        seconds_before=_BASELINE_SECONDS,
        seconds_after=MINUTE,
    )
    return features.withColumn("is_test", F.col("slot_start") >= last_day).selectExpr(
        "* EXCEPT (last, slot_start)",
        "slot_start AS window_start",
        "last.last_pulse",
        "last.last_oxygen",
    )


def predict_low_oxygen(readings: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability of a low reading within the next minute for each window with normal oxygen.

    Trains on data before the last day, saves the model, and scores all windows with the saved model.
    """
    examples = checkpointed(
        _build_feature_windows(readings)
        .filter(f"lowest >= {LOW_OXYGEN} AND lowest_soon IS NOT NULL")
        .withColumn("label", F.col("lowest_soon") < LOW_OXYGEN)
    )
    LOW_OXYGEN_RISK.train(examples.filter("NOT is_test"), model_path)
    return LOW_OXYGEN_RISK.score(examples, model_path).select(
        "patient_id", "window_start", "label", "is_test", "score"
    )


def forecast_heart_rate(readings: DataFrame, model_path: str) -> DataFrame:
    """For each window, forecast the next window's mean heart rate. Trains and scores like `predict_low_oxygen`."""
    examples = checkpointed(
        _build_feature_windows(readings).filter("actual IS NOT NULL")
    )
    NEXT_HEART_RATE.train(examples.filter("NOT is_test"), model_path)
    forecasts = NEXT_HEART_RATE.forecast(examples, model_path)
    return forecasts.select(
        "patient_id", "window_start", "is_test", "actual", "forecast"
    )
