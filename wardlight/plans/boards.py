"""Queries that build the alert history, patient statuses and status board from delivered alerts."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.alerting import archive, board, pins, registry, station, status
from wardlight.schemas import REGISTRY
from wardlight.scratch import new_folder
from wardlight.sources.stores import KeyedTable, Snapshot
from wardlight.sources.tables import read_table, repartition_if_needed


def archive_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each archive delivery into an alert history row."""
    return archive.normalize_messages(
        read_table(spark, data_dir, "archive_messages")
    ).drop("alert_id")


def history_payload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert history to a separate typed table, recovering fields found only in the raw payloads."""
    table = Snapshot(
        spark, new_folder(spark, "recovered"), archive.RECOVERED_ALERT_SCHEMA
    )
    table.replace(
        archive.extract_payload_fields(
            repartition_if_needed(
                read_table(spark, data_dir, "alert_history"), "alert_id"
            )
        )
    )
    return table.read()


def station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed entry that the urgent or warning station displays for each delivery."""
    return station.build_feed(
        station.parse_deliveries(read_table(spark, data_dir, "station_messages"))
    )


def status_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts and deletes that deliveries apply to the status store."""
    return station.build_changelog(
        station.parse_deliveries(read_table(spark, data_dir, "station_messages"))
    ).drop("event_order")


def status_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status store as one typed row per patient."""
    return status.scan(
        status.flatten_records(read_table(spark, data_dir, "status_records"))
    )


def pinned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patient IDs in the pin store."""
    return pins.get_pinned_patients(read_table(spark, data_dir, "pin_members"))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a snapshot of current patient statuses from the published alerts."""
    snapshot = Snapshot(
        spark, new_folder(spark, "statuses"), status.PATIENT_STATUS_SCHEMA
    )
    snapshot.replace(status.get_latest_statuses(read_table(spark, data_dir, "alerts")))
    return snapshot.read()


def _build_board(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "registry")
    pin_members = read_table(spark, data_dir, "pin_members")
    return board.build_board(patients, status_scan(spark, data_dir), pin_members)


def status_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sorted status board as JSON and return the published rows."""
    snapshot = Snapshot(
        spark, new_folder(spark, "board"), board.PUBLISHED_BOARD_SCHEMA, "json"
    )
    board.publish(_build_board(spark, data_dir), snapshot)
    return snapshot.read()


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the status board as labelled cards, grouped into critical and normal sections."""
    return board.build_cards(_build_board(spark, data_dir))


def board_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, pinned, critical and normal patients on the status board."""
    return board.build_summary(_build_board(spark, data_dir))


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh baselines in a copy of the registry from each patient's normal-range readings."""
    store = KeyedTable(spark, new_folder(spark, "registry"), REGISTRY, ["patient_id"])
    store.seed(read_table(spark, data_dir, "registry"))
    refreshed = registry.refresh_baselines(
        store, read_table(spark, data_dir, "telemetry")
    )
    return refreshed.select(
        "patient_id",
        "baseline_heart_rate",
        "baseline_oxygen_level",
        "calm_readings",
        "changed",
    )
