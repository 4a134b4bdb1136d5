"""Cluster earthquakes into hotspots using spherical k-means."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    get,
    struct,
)

from millrace.functions.geo import (
    AXES,
    chord_length,
    vector_to_lat_lon,
    is_valid_coordinate,
    to_unit_vector,
)
from millrace.functions.literals import collection_literal
from millrace.sources.files import Location

CONVERGENCE_TOLERANCE_KM = 20.0
MAX_REFINEMENT_ITERATIONS = 200


def add_unit_vectors(events: DataFrame) -> DataFrame:
    """Filter to events with valid coordinates and add their unit vector columns."""
    latitude = col("latitude")
    longitude = col("longitude")
    return events.filter(is_valid_coordinate(latitude, longitude)).withColumns(
        to_unit_vector(latitude, longitude)
    )


@dataclass(frozen=True)
class HotspotModel:
    """Spherical k-means model whose cluster centres are stored as unit vectors."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, points: DataFrame, num_clusters: int = 12, seed: int = 0
    ) -> HotspotModel:
        """Fit ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer.

        MLlib computes the initial centres. It may return too few or stop early, so missing centres
        are added and the result is refined until no centre would move more than
        ``CONVERGENCE_TOLERANCE_KM``. ``points`` is scanned repeatedly and should be materialized.
        """
        distinct_points = points.select(*AXES).distinct().take(num_clusters + 1)
        if len(distinct_points) <= num_clusters:
            return cls(sorted(map(list, distinct_points)))
        centres = [list(distinct_points[0])]
        if num_clusters > 1:
            vectors = points.select(array_to_vector(array(*AXES)).alias("features"))
            kmeans = KMeans(
                k=num_clusters,
                distanceMeasure="cosine",
                tol=chord_length(CONVERGENCE_TOLERANCE_KM) ** 2 / 2,
                seed=seed,
            )
            centres = [
                centre.tolist() for centre in kmeans.fit(vectors).clusterCenters()
            ]
        for _ in range(MAX_REFINEMENT_ITERATIONS):
            updated_centres = cls(centres)._improve(points, num_clusters)
            if updated_centres is None:
                return cls(centres)
            centres = updated_centres
        raise RuntimeError(
            f"regions did not settle within {MAX_REFINEMENT_ITERATIONS} steps"
        )

    @classmethod
    def load(cls, path: Location) -> HotspotModel:
        """Load a model from a JSON file."""
        return cls(**path.read_json())

    def save(self, path: Location) -> None:
        """Save the model as JSON. The file must not already exist."""
        path.write_json(asdict(self))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest cluster as ``cluster_no``, with the coordinates of its centre."""
        centre_coordinates = [vector_to_lat_lon(centre) for centre in self.centres]
        centre = get(
            collection_literal(centre_coordinates, "array<array<double>>"), "cluster_no"
        )
        assigned = self._nearest(points).drop("_distance")
        return assigned.withColumns(
            {"centre_latitude": centre[0], "centre_longitude": centre[1]}
        )

    def _nearest(self, points: DataFrame) -> DataFrame:
        squared_distance_exprs = (
            " + ".join(
                f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centre)
            )
            for centre in self.centres
        )
        distances = expr(
            f"cast(array({', '.join(squared_distance_exprs)}) AS array<double>)"
        )
        min_distance = array_min(distances)
        cluster_index = (array_position(distances, min_distance) - 1).cast("int")
        return points.withColumns(
            {"cluster_no": cluster_index, "_distance": min_distance}
        )

    def _improve(
        self, points: DataFrame, num_clusters: int
    ) -> list[list[float]] | None:
        """Return updated centres, or None if no cluster is missing and the centres have converged."""
        clusters = (
            self._nearest(points)
            .groupBy("cluster_no")
            .agg(
                array(*map(F.sum, AXES)).alias("total"),
                F.max(struct("_distance", *AXES)).alias("outlier"),
            )
            .collect()
        )
        used_centres = [self.centres[cluster.cluster_no] for cluster in clusters]
        if len(used_centres) < num_clusters:
            outliers = sorted((cluster.outlier for cluster in clusters), reverse=True)
            return (
                used_centres + [point for distance, *point in outliers if distance > 0]
            )[:num_clusters]
        means = [
            _normalize(cluster.total) or centre
            for cluster, centre in zip(clusters, used_centres)
        ]
        return (
            means
            if max(map(math.dist, used_centres, means))
            > chord_length(CONVERGENCE_TOLERANCE_KM)
            else None
        )


def _normalize(vector: list[float]) -> list[float] | None:
    length = math.hypot(*vector)
    return [value / length for value in vector] if length else None
