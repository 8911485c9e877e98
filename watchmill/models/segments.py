"""Segment contracts by viewing habits using k-means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, expr, lit, struct

from watchmill.functions.formats import DURATION_CAP
from watchmill.functions.numbers import total
from watchmill.models.stored import StoredModel
from watchmill.operators import activity
from watchmill.sources.scratch import materialize

APP_SHARES = {"channel_share": "CHANNEL", "vod_share": "VOD", "child_share": "CHILD"}
FEATURES = ["active_share", "session_share_of_day", *APP_SHARES]


def build_viewing_features(clean_df: DataFrame) -> DataFrame:
    """Compute the five features per contract. All range from 0 to 1, so no scaling is needed."""
    seconds = col("total_duration_seconds")
    monthly_df = activity.aggregate_by_month(
        clean_df,
        ["contract_id"],
        count("*").alias("sessions"),
        F.sum(seconds).alias("seconds"),
        *(
            total(seconds, col("app_name") == app).alias(name)
            for name, app in APP_SHARES.items()
        ),
    )
    monthly_df = materialize(monthly_df, "months")
    overall_activity_df = monthly_df.groupBy("month").agg(activity.merge_active_days())
    total_active_days = overall_activity_df.agg(
        F.sum(activity.count_active_days())
    ).scalar()
    features_df = monthly_df.groupBy("contract_id").agg(
        (F.sum(activity.count_active_days()) / total_active_days).alias("active_share"),
        (F.sum("seconds") / F.sum("sessions") / DURATION_CAP).alias(
            "session_share_of_day"
        ),
        *((F.sum(name) / F.sum("seconds")).alias(name) for name in APP_SHARES),
    )
    return materialize(features_df, "habits")


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Cluster centres, ordered by descending segment size."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> SegmentModel:
        """Cluster `build_viewing_features` output. No segment is empty, given enough distinct rows."""
        if features_df.isEmpty():
            return cls([])
        training_df = features_df.select(
            array_to_vector(array(*FEATURES)).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(
            training_df
        )
        model = cls(
            [centre.tolist() for centre in kmeans_model.clusterCenters()]
        )._by_size(features_df)
        # With many duplicate rows, k-means can return too few centres. Add the farthest point as one.
        for _ in range(2 * num_segments):
            if len(model.centres) == num_segments:
                break
            distance = model._nearest()["distance"]
            farthest = F.max(
                struct(distance.alias("distance"), array(*FEATURES).alias("at"))
            )
            ((distance, point),) = features_df.agg(farthest).first()
            if distance == 0:
                break
            model = cls([*model.centres, point])._by_size(features_df)
        return model

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add segment_no, the 1-based index of the nearest centre."""
        segment_no = (
            self._nearest()["number"] if self.centres else lit(None).cast("int")
        )
        return features_df.withColumn("segment_no", segment_no)

    def _nearest(self) -> Column:
        def build_candidate(segment_no: int, centre: list[float]) -> Column:
            squared_diffs = (
                f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centre)
            )
            # Break ties on the centre itself so that renumbering segments does not change membership.
            return struct(
                expr(" + ".join(squared_diffs)).alias("distance"),
                lit(str(centre)).alias("centre"),
                lit(segment_no).alias("number"),
            )

        return array_min(
            array(
                *(
                    build_candidate(*segment)
                    for segment in enumerate(self.centres, start=1)
                )
            )
        )

    def _by_size(self, features_df: DataFrame) -> SegmentModel:
        """Return a model with empty segments dropped and the rest sorted by descending size."""
        segment_sizes = self.assign(features_df).groupBy("segment_no").count().collect()
        ranked = sorted(
            (-size, self.centres[segment_no - 1]) for segment_no, size in segment_sizes
        )
        return SegmentModel([centre for _, centre in ranked])
