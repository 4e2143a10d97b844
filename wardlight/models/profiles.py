"""What is usual for each patient: who resembles whom, and which readings are out of character."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.moments import exact_square, population_variance
from wardlight.functions.rules import (
    FAST_PULSE,
    HAS_SENSOR_CONTACT,
    LOW_OXYGEN,
    SLOW_PULSE,
)
from wardlight.models.training import MAX_ITERATIONS
from wardlight.operators.neighbours import find_nearest_neighbours
from wardlight.operators.salting import SALT, with_arrival_salt
from wardlight.scratch import checkpointed, stored

MIN_READINGS = 30

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.82
_MIN_DETERMINANT = 1e-6

_FEATURES = ("avg_heart_rate", "stddev_heart_rate", "avg_oxygen")
_STANDARDISED_FEATURES = tuple(f"{trait}_z" for trait in _FEATURES)


def build_profiles(readings: DataFrame) -> DataFrame:
    """The traits of each patient with enough readings, also standardised over all patients, as ``<trait>_z``.

    Traits come from exact sums, so equal readings give equal traits to the last bit, in any row order.
    """
    traits = checkpointed(
        readings.filter(HAS_SENSOR_CONTACT)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("heart_rate").alias("heart_rate_sum"),
            F.sum(exact_square("heart_rate")).alias("heart_rate_squares"),
            F.sum("oxygen_level").alias("oxygen_sum"),
        )
        .withColumns(
            {
                "avg_heart_rate": F.expr("heart_rate_sum / readings"),
                "stddev_heart_rate": F.sqrt(
                    population_variance(
                        "readings", "heart_rate_sum", "heart_rate_squares"
                    )
                ),
                "avg_oxygen": F.expr("oxygen_sum / readings"),
            }
        )
        .filter(F.col("readings") >= MIN_READINGS)
    )
    scales = traits.selectExpr(
        *(
            f"array(avg({trait}), if(min({trait}) < max({trait}), stddev_pop({trait}), NULL))"
            for trait in _FEATURES
        )
    ).first()
    return traits.withColumns(
        {
            axis: F.zeroifnull((F.col(trait) - F.lit(mean)) / F.lit(spread))
            for axis, trait, (mean, spread) in zip(
                _STANDARDISED_FEATURES, _FEATURES, scales
            )
        }
    )


def find_similar_patients(readings: DataFrame, count: int = 5) -> DataFrame:
    """Each patient's `count` nearest others by standardised profile. The search is exact."""
    return find_nearest_neighbours(
        build_profiles(readings), "patient_id", _STANDARDISED_FEATURES, count
    )


def cluster_by_vitals(
    readings: DataFrame, groups: int = 4, seed: int = 1, partitions: int = 16
) -> DataFrame:
    """k-means groups of the standardised profiles, numbered by rising mean heart rate.

    The seeded start depends on where each row lies, so the profiles are first laid out in a fixed number of
    `partitions`. Like the seed, that number selects the start; neither the data's size nor the cluster does.
    """
    points = build_profiles(readings).withColumn(
        "features", array_to_vector(F.array(*_STANDARDISED_FEATURES))
    )
    if points.isEmpty():
        return points.select("patient_id", *_FEATURES, F.lit(0).alias("group_id"))
    laid_out = points.repartition(partitions, "patient_id").sortWithinPartitions(
        "patient_id"
    )
    model = KMeans(k=groups, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3).fit(laid_out)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = F.lit([sorted(centres).index(centre) for centre in centres])
    return model.transform(points).select(
        "patient_id", *_FEATURES, numbers[F.col("prediction")].alias("group_id")
    )


def detect_anomalies(
    readings: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """The readings whose squared Mahalanobis distance from the patient's own vitals is above `min_score`.

    Moments are taken per patient and salt and then pooled. That leaves a copy of the model on each value of the
    salt, so the readings of a busy device meet their model in many tasks.
    """
    usable = with_arrival_salt(readings.filter(HAS_SENSOR_CONTACT))
    moments = {
        "var_pulse": ("heart_rate", "heart_rate"),
        "var_oxygen": ("oxygen_level", "oxygen_level"),
        "covar": ("heart_rate", "oxygen_level"),
    }

    def pooled(value: str) -> Column:
        return F.expr(
            f"sum(readings * ({value})) OVER (PARTITION BY patient_id) / all_readings"
        )

    models = (
        usable.groupBy("patient_id", SALT)
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(vital).alias(vital) for vital in moments["covar"]),
            *(F.covar_pop(*vitals).alias(name) for name, vitals in moments.items()),
        )
        .withColumn(
            "all_readings", F.expr("sum(readings) OVER (PARTITION BY patient_id)")
        )
        .withColumns({f"mean_{vital}": pooled(vital) for vital in moments["covar"]})
        .withColumns(
            {
                name: pooled(f"{name} + {_deviation_sql(x)} * {_deviation_sql(y)}")
                for name, (x, y) in moments.items()
            }
        )
        .withColumn("determinant", F.expr("var_pulse * var_oxygen - covar * covar"))
        .filter(
            (F.col("all_readings") >= MIN_READINGS)
            & (F.col("determinant") >= _MIN_DETERMINANT)
        )
        .drop(*moments["covar"])
    )
    pulse, oxygen = map(_deviation_sql, moments["covar"])
    spread = f"var_oxygen * {pulse} * {pulse} - 2 * covar * {pulse} * {oxygen} + var_pulse * {oxygen} * {oxygen}"
    return (
        usable.join(stored(models), ["patient_id", SALT])
        .selectExpr(
            "seq",
            "patient_id",
            "heart_rate",
            "oxygen_level",
            f"try_divide({spread}, determinant) AS score",
            f"heart_rate BETWEEN {SLOW_PULSE} AND {FAST_PULSE} AND oxygen_level >= {LOW_OXYGEN} AS within_limits",
        )
        .filter(F.col("score") > min_score)
    )


def _deviation_sql(vital: str) -> str:
    return f"({vital} - mean_{vital})"
