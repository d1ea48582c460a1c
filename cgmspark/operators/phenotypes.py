"""Groups of subjects whose glucose follows a similar course over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.operators.sizing import materialize

DAYS_PER_PARTITION = 100_000
MAX_STARTS = 20


def glucose_days(hourly: DataFrame) -> DataFrame:
    """``subject_id`` and ``day``, the 24 mean glucose values by hour, of every subject that has them all."""
    hours = F.array_sort(F.collect_list(F.struct("hour", "mean_glucose")))
    days = hourly.where("subject_id is not null").groupBy("subject_id").agg(hours.alias("hours")).where(F.size("hours") == 24)
    return days.select("subject_id", F.transform("hours", lambda h: h["mean_glucose"]).alias("day"))


def group_days(days: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """``days`` with a ``label``: k-means over the different days, each weighted by the subjects that share it.

    Up to ``k`` different days form a group each. The different days are laid out by their values, so that a rerun
    starts from the same centres; a start that leaves a group empty is replaced by the next.
    """
    different = days.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("subjects"))
    found = different.count()
    if found <= k:
        labels = different.select("day", F.row_number().over(Window.orderBy("day")).alias("label"))
        return days.join(F.broadcast(labels), "day")
    laid_out = different.repartition(1 + found // DAYS_PER_PARTITION, "day").sortWithinPartitions("day")
    points = materialize(laid_out.withColumn("features", array_to_vector("day")))
    for start in range(MAX_STARTS):
        model = KMeans(k=k, seed=seed + start, maxIter=300, tol=0.0, weightCol="subjects", predictionCol="label").fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0:
            return model.transform(days.withColumn("features", array_to_vector("day"))).drop("features")
    raise RuntimeError(f"no start of {MAX_STARTS} gave {k} groups with members")


def group_profiles(grouped: DataFrame) -> DataFrame:
    """One row per group: ``label``, ``cluster`` from 1 by mean level, ``n_members`` and ``centre``, its mean day."""
    hours = grouped.select("label", F.posexplode("day").alias("hour", "glucose")).groupBy("label", "hour")
    means = hours.agg(F.avg("glucose").alias("glucose"), F.count(F.lit(1)).alias("n"))
    centres = means.groupBy("label").agg(
        F.max("n").alias("n_members"),
        F.avg("glucose").alias("level"),
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "glucose"))), lambda h: h["glucose"]).alias("centre"),
    )
    number = F.row_number().over(Window.orderBy("level", "centre"))  # k rows
    return centres.select("label", number.alias("cluster"), "n_members", "centre")


def glucose_phenotypes(grouped: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each subject's ``cluster``, its number of members, and the subject's Euclidean ``distance`` from its mean day."""
    squares = F.zip_with("day", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    joined = grouped.join(F.broadcast(profiles), "label")
    return joined.select("subject_id", "cluster", "n_members", distance.alias("distance"))
