"""Patient profile lookups, defaults for unregistered patients, and baseline updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.schemas import REGISTRY
from wardlight.scratch import checkpointed
from wardlight.sources.stores import KeyedTable

# Default SQL expressions for the profile of an unregistered patient.
_PROFILE_DEFAULTS = {
    "patient_name": "concat('Patient ', patient_id)",
    "home_zone": f"'{rules.UNKNOWN}'",
    "dementia_flag": "false",
    "baseline_heart_rate": "70",
    "baseline_oxygen_level": "96",
}
PROFILE_COLUMNS = tuple(_PROFILE_DEFAULTS)

MIN_BASELINE_READINGS = 100
_BASELINES = {
    "baseline_heart_rate": "heart_rate",
    "baseline_oxygen_level": "oxygen_level",
}


def select_profiles(registry: DataFrame, *cols: str) -> DataFrame:
    """Select ``patient_id`` and a ``profile`` struct of `cols`. The whole struct is null if an outer join has no match."""
    return registry.select("patient_id", F.struct(*cols).alias("profile"))


def profile_fields(*cols: str) -> list[Column]:
    """Return the given ``profile`` fields, preserving nulls. Defaults apply only when the whole profile is missing."""
    return [
        F.expr(
            f"if(profile IS NULL, {_PROFILE_DEFAULTS[name]}, profile.{name}) AS {name}"
        )
        for name in cols
    ]


def with_profile(df: DataFrame, registry: DataFrame, *cols: str) -> DataFrame:
    """Add the given profile columns. The join key is ``patient_id``, so aggregate before calling this."""
    return df.join(select_profiles(registry, *cols), "patient_id", "left").select(
        *df.columns, *profile_fields(*cols)
    )


def compute_baselines(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the registry with baselines set to the medians of each patient's normal readings, if there are enough.

    Normal vitals have at most 71 distinct values, so the exact median uses a small histogram built before the shuffle.
    """
    medians = [
        F.expr(f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {vital})) AS {vital}")
        for vital in _BASELINES.values()
    ]
    normal_stats_df = (
        readings.filter(f"heart_rate BETWEEN {rules.SLOW_PULSE} AND {rules.FAST_PULSE}")
        .filter(f"oxygen_level BETWEEN {rules.LOW_OXYGEN} AND {rules.MAX_OXYGEN}")
        .groupBy("patient_id")
        .agg(F.count("*").alias("calm_readings"), *medians)
    )
    has_enough_readings = f"calm_readings >= {MIN_BASELINE_READINGS}"
    baseline_differs = " OR ".join(
        f"{vital} != {baseline}" for baseline, vital in _BASELINES.items()
    )
    return (
        registry.join(normal_stats_df, "patient_id", "left")
        .fillna({"calm_readings": 0})
        .withColumn(
            "changed", F.expr(f"{has_enough_readings} AND ({baseline_differs})")
        )
        .withColumns(
            {
                baseline: F.expr(f"if(changed, {vital}, {baseline})")
                for baseline, vital in _BASELINES.items()
            }
        )
        .select(*REGISTRY, "calm_readings", "changed")
    )


def refresh_baselines(store: KeyedTable, readings: DataFrame) -> DataFrame:
    """Upsert changed baselines into the registry and return all profiles with ``calm_readings`` and ``changed``."""
    baselines_df = checkpointed(compute_baselines(store.read(), readings))
    store.merge(baselines_df.filter("changed"))
    return store.read().join(
        baselines_df.select("patient_id", "calm_readings", "changed"), "patient_id"
    )
