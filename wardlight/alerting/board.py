"""The nurses' status board, listing every patient who is registered, has a status or is pinned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.alerting import pins, status
from wardlight.alerting.registry import PROFILE_COLUMNS, profile_fields, select_profiles
from wardlight.functions.rules import UNKNOWN
from wardlight.operators.ranking import with_row_number
from wardlight.schemas import REGISTRY
from wardlight.sources.stores import Snapshot

BOARD_SCHEMA = {
    **REGISTRY,
    **dict.fromkeys(status.FIELD_DEFAULTS, "string"),
    "pinned": "boolean",
    "active_alert": "boolean",
}
PUBLISHED_BOARD_SCHEMA = {
    "patient_id": "bigint",
    "board_position": "bigint",
    **BOARD_SCHEMA,
}

# Default SQL expressions for patients without a status.
_NO_ALERT_DEFAULTS = {
    "status": "'NORMAL'",
    "last_rule": "'NO_ACTIVE_ALERT'",
    "last_message": "'Monitored patient, no active alerts'",
    "location_zone": "home_zone",
    "updated_at": "'N/A'",
}


def is_critical() -> Column:
    """Check whether the status contains CRITICAL or URGENT, ignoring case, since stored statuses are free text."""
    return F.upper("status").rlike("CRITICAL|URGENT")


def build_board(
    registry: DataFrame, statuses: DataFrame, pin_members: DataFrame
) -> DataFrame:
    """Build one `BOARD_SCHEMA` row per patient, unordered.

    Extra columns in `statuses` are preserved and are null for patients without a status.
    The three inputs are unioned and aggregated, which takes one shuffle where two full joins would take several.
    """
    cols = [name for name in statuses.columns if name != "patient_id"]
    status_exprs = [
        f"if(active_alert, current.{name}, {_NO_ALERT_DEFAULTS.get(name, 'NULL')}) AS {name}"
        for name in cols
    ]
    pinned_df = (
        pins.with_patient_id(pin_members)
        .filter("patient_id IS NOT NULL")
        .selectExpr("patient_id", "true AS pinned")
    )
    return (
        select_profiles(registry, *PROFILE_COLUMNS)
        .unionByName(
            statuses.select("patient_id", F.struct(*cols).alias("current")),
            allowMissingColumns=True,
        )
        .unionByName(pinned_df, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(
            F.expr("any_value(profile, true) AS profile"),
            F.expr("any_value(current, true) AS current"),
            F.expr("count(pinned) > 0 AS pinned"),
            F.expr("count(current) > 0 AS active_alert"),
        )
        .select("*", *profile_fields(*PROFILE_COLUMNS))
        .selectExpr(*REGISTRY, *status_exprs, "pinned", "active_alert")
    )


def with_board_position(board: DataFrame) -> DataFrame:
    """Add ``board_position``: pinned patients first, then critical ones, then by id."""
    return with_row_number(
        board, "board_position", [F.desc("pinned"), is_critical().desc(), "patient_id"]
    )


def publish(board: DataFrame, snapshot: Snapshot, label: str | None = None) -> None:
    """Overwrite `snapshot` with the board. Reading its files in name order yields the rows in board order."""
    snapshot.replace(
        with_board_position(board).sortWithinPartitions("board_position"), label
    )


def build_cards(board: DataFrame) -> DataFrame:
    """Build labelled dashboard cards, numbered within the critical and normal sections. Warnings go under normal."""
    is_warning = F.upper("status").contains(status.WARNING)
    badge = (
        F.when(is_critical(), "critical")
        .when(is_warning, "warning")
        .otherwise("neutral")
    )
    cards_df = board.withColumn("badge", badge).selectExpr(
        "patient_id",
        "if(badge = 'critical', 'critical', 'normal') AS section",
        "badge",
        "printf('%s (ID %d)', coalesce(nullif(patient_name, ''), concat('Patient ', patient_id)), patient_id) AS title",
        f"coalesce(nullif(home_zone, ''), '{UNKNOWN}') AS home_label",
        "if(active_alert, 'Active alert', 'Monitoring') AS state_label",
        "if(dementia_flag, 'Yes', 'No') AS dementia_label",
        "printf('%d bpm / SpO2 %d%%', baseline_heart_rate, baseline_oxygen_level) AS baseline_label",
        "pinned",
    )
    ranked_df = with_row_number(
        cards_df,
        "section_position",
        [F.desc("pinned"), "patient_id"],
        within=["section"],
    )
    return ranked_df.select(
        "patient_id", "section", "section_position", *cards_df.columns[2:]
    )


def build_summary(board: DataFrame) -> DataFrame:
    """Aggregate the board into a single row of counts for the dashboard header."""
    return board.agg(
        F.count("*").alias("patients"),
        F.count_if("pinned").alias("pinned"),
        F.count_if(is_critical()).alias("critical"),
        F.count_if(~is_critical()).alias("normal"),
    )
