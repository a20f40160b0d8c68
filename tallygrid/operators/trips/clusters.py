"""K-means clustering of pickup locations, treating longitude and latitude as planar coordinates."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.geo import PICKUP
from tallygrid.functions.numeric import hash_uniform
from tallygrid.functions.vectors import array_from_exprs
from tallygrid.storage.scratch import ScratchSpace

# Number of k-means restarts with different initial centres. All restarts share each pass over the data.
_N_RESTARTS = 16


def cluster_pickups(
    trips: DataFrame, n_clusters: int = 10, *, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Return ``n_clusters`` centres (at most one per distinct position) with pickup counts and squared errors.

    Lloyd's algorithm runs on all pickups until the relative error reduction is within ``tolerance``.
    It is initialised from the best of several restarts on zones weighted by pickup count, which saves
    most of the full passes and avoids the poor local optimum that a single run often converges to.
    """
    pickups = trips.where(PICKUP.is_usable())
    points = pickups.select(
        F.col(PICKUP.longitude).alias("x"), F.col(PICKUP.latitude).alias("y")
    )
    zones = pickups.groupBy(PICKUP.zone().alias("place")).agg(
        F.avg(PICKUP.longitude).alias("x"),
        F.avg(PICKUP.latitude).alias("y"),
        F.count("*").alias("n"),
    )
    with ScratchSpace(trips.sparkSession, "places") as scratch:
        weighted_points, metrics = scratch.save_and_measure(
            zones, n_places=F.count("*")
        )
        if metrics["n_places"] < n_clusters:
            positions = points.groupBy("x", "y").agg(F.count("*").alias("n"))
            weighted_points = scratch.save(
                positions.withColumn("place", F.xxhash64("x", "y"))
            )
        centres = _fit_best_centres(
            weighted_points, _init_centres(weighted_points, n_clusters, seed), tolerance
        )

    while True:
        centres = centres[np.lexsort(centres.T[::-1])]
        nearest = F.col("centres")[F.col("cluster_id")]
        assigned = _assign_to_centres(points, centres[None]).withColumns(
            {"longitude": nearest[0], "latitude": nearest[1]}
        )
        clusters = assigned.groupBy("cluster_id", "longitude", "latitude").agg(
            F.count("*").alias("n_pickups"),
            F.sum("distance").alias("sse"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
        )
        cluster_table = clusters.toArrow().sort_by("cluster_id")
        stats = cluster_table.to_pandas()
        active_centres = centres[stats["cluster_id"]]
        means = stats[["x", "y"]].to_numpy()
        if len(active_centres) < len(centres):
            farthest_point = (
                assigned.orderBy(F.desc("distance"), "x", "y").select("x", "y").first()
            )
            centres = np.vstack(
                [
                    active_centres,
                    np.tile(farthest_point, (len(centres) - len(active_centres), 1)),
                ]
            )
            continue
        sse_reduction = stats["n_pickups"] @ ((means - active_centres) ** 2).sum(axis=1)
        sse = stats["sse"].sum()
        if (
            sse == 0
            or sse_reduction <= tolerance * sse
            or np.allclose(means, active_centres, rtol=1e-12, atol=0)
        ):
            return trips.sparkSession.createDataFrame(cluster_table).drop("x", "y")
        centres = means


def _assign_to_centres(points: DataFrame, centre_sets: np.ndarray) -> DataFrame:
    """Find each point's nearest centre and squared distance per restart. Ties go to the first centre."""
    centres_literal = F.from_json(
        F.lit(json.dumps(centre_sets.tolist())), "array<array<array<double>>>"
    )
    squared_distances = array_from_exprs(
        " + ".join(
            f"({axis} - centres[{k}][{dim}]) * ({axis} - centres[{k}][{dim}])"
            for dim, axis in enumerate("xy")
        )
        for k in range(centre_sets.shape[1])
    )
    return (
        points.select("*", F.posexplode(centres_literal).alias("attempt", "centres"))
        .withColumn("squares", squared_distances.cast("array<double>"))
        .withColumn("distance", F.array_min("squares"))
        .withColumn(
            "cluster_id",
            (F.array_position("squares", F.col("distance")) - 1).cast("int"),
        )
    )


def _init_centres(weighted_points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """Initialise each restart with k-means++, sampling one centre per pass by weight times squared distance.

    Each point draws an exponentially distributed key with that rate, and the smallest key is selected.
    """
    centre_sets = np.empty((_N_RESTARTS, 0, 2))
    rate = F.col("n") * F.coalesce("distance", F.lit(1.0))
    for centre_idx in range(n_clusters):
        sample_key = (
            -F.log(hash_uniform(seed, "attempt", F.size("centres"), "place")) / rate
        )
        sampled = (
            _assign_to_centres(weighted_points, centre_sets)
            .where(rate > 0)
            .groupBy("attempt")
            .agg(F.min_by(F.array("x", "y"), sample_key))
        )
        centres = [[centre] for _, centre in sorted(sampled.collect())]
        if len(centres) < _N_RESTARTS:
            break
        centre_sets = np.insert(centre_sets, [centre_idx], centres, axis=1)
    return centre_sets


def _fit_best_centres(
    weighted_points: DataFrame, centre_sets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm on all restarts until the lowest error converges, and return the best centres."""

    def weighted_sum(name: str) -> Column:
        return F.sum(F.col("n") * F.col(name))

    best_error = np.inf
    while True:
        errors = np.zeros(len(centre_sets))
        clusters = _assign_to_centres(weighted_points, centre_sets).groupBy(
            "attempt", "cluster_id"
        )
        for restart, cluster_id, x, y, error in clusters.agg(
            weighted_sum("x") / F.sum("n"),
            weighted_sum("y") / F.sum("n"),
            weighted_sum("distance"),
        ).collect():
            errors[restart] += error
            if error:
                centre_sets[restart, cluster_id] = x, y
        if not 0 < errors.min() < best_error * (1 - tolerance):
            return centre_sets[errors.argmin()]
        best_error = errors.min()
