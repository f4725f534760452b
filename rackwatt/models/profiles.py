"""Cluster servers by the shape of their daily power curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.times import epoch_seconds
from rackwatt.scratch import cached, materialize

_HOURS_PER_DAY = 24
_PROFILES_PER_TASK = 100_000


def build_load_profiles(readings: DataFrame) -> DataFrame:
    """Return each instance's ``profile`` (mean watts per UTC hour of day, normalized to mean 1) and ``peak_hour``.

    Instances with a missing hour or non-positive mean power have no valid profile and are dropped.
    """
    hour_expr = f"int(pmod({epoch_seconds()}, 86400) DIV 3600) AS hour"
    curves = summarize(
        summarize(readings, ["instance", hour_expr], watts="avg(watts)"),
        ["instance"],
        curve="sort_array(collect_list(struct(hour, watts))).watts",
    )
    curves = with_columns(
        curves,
        average=f"aggregate(curve, 0D, (_sum, _watts) -> _sum + _watts) / {_HOURS_PER_DAY}",
    )
    return curves.where(f"size(curve) = {_HOURS_PER_DAY} AND average > 0").selectExpr(
        "instance",
        "transform(curve, _watts -> _watts / average) AS profile",
        "int(array_position(curve, array_max(curve))) - 1 AS peak_hour",
    )


def cluster_load_profiles(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster instance profiles with k-means and compute each one's ``distance`` to its cluster centroid.

    Uses the lowest-cost model of ``num_runs`` seeded runs. Profiles are partitioned and sorted by instance, so results
    are deterministic.
    """
    profiles = materialize(build_load_profiles(readings), "load-profiles")
    num_instances, num_distinct_profiles = profiles.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    if min(num_clusters, num_distinct_profiles) < 2:
        return profiles.selectExpr(
            "instance", "0 AS cluster_id", "0D AS distance", "peak_hour"
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    num_partitions = 1 + num_instances // _PROFILES_PER_TASK
    with cached(
        vectors.repartition(num_partitions, "instance").sortWithinPartitions("instance")
    ) as training_df:
        kmeans = KMeans(
            k=min(num_clusters, num_distinct_profiles),
            initSteps=3,
            tol=0.0,
            maxIter=200,
            predictionCol="cluster_id",
        )
        models = [
            kmeans.fit(training_df, {kmeans.seed: seed}) for seed in range(num_runs)
        ]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    assignments = best_model.transform(vectors)
    centroids = summarize(
        assignments,
        ["cluster_id"],
        centre=f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})",
    )
    squared_diffs = "zip_with(profile, centre, (_own, _mean) -> pow(_own - _mean, 2))"
    distance_expr = f"round(sqrt(aggregate({squared_diffs}, 0D, (_sum, _square) -> _sum + _square)), 12) AS distance"
    return assignments.join(centroids, "cluster_id").selectExpr(
        "instance", "cluster_id", distance_expr, "peak_hour"
    )
