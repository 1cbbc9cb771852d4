"""Rank trips by how unusual their driving is, without any labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.hot import with_positions
from roadlens.plans.telemetry import feature_table
from roadlens.schema import TRIP

# Features that grow with harsh or restless driving. Travel time is left out:
# passengers report long trips more often, whatever the driving.
HARSH = ["speed_max", "speed_std", "speed_sub_t5_std", "speed_sub_t5_max", "accx_max", "accy_max", "accz_max",
         "accz_std", "disp_sub_t5_std", "disp_sub_t5_90perc"]
CEILING = 10.0  # one broken sensor must not outweigh all else


def unusual_trips(features: DataFrame, columns: Sequence[str] = HARSH) -> DataFrame:
    """Rank trips by their mean excess over the median trip, in units of the middle half's width.

    A value below the median or missing adds nothing, and one feature adds at
    most ``CEILING``. ``reason`` names the feature that adds most (the first of
    equals; NULL if none adds). Equal scores are ranked by trip id.
    """
    stats = features.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in columns])
    stats = stats.select(*[F.col(c).alias(f"_q_{c}") for c in columns])

    def excess(c: str):
        low, middle, high = (F.col(f"_q_{c}")[i] for i in range(3))
        return F.least(F.greatest(F.try_divide(F.col(c) - middle, high - low), F.lit(0.0)), F.lit(CEILING))

    scored = features.select(TRIP, *columns).join(F.broadcast(stats)).select(TRIP, F.array(*map(excess, columns)).alias("_e"))
    top = F.array_max("_e")
    reason = F.when(top > 0, F.element_at(F.array(*map(F.lit, columns)), F.array_position("_e", top).cast("int")))
    total = F.aggregate("_e", F.lit(0.0), lambda a, e: a + e)
    scored = scored.select(TRIP, (total / len(columns)).alias("score"), reason.alias("reason"), (-total).alias("_order"))
    return with_positions(scored, [], ["_order", TRIP], "rank").select(TRIP, "rank", "score", "reason")


def unsupervised_danger_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training trips, the most unusual driving first."""
    return unusual_trips(feature_table(spark, data_dir).checkpoint())
