"""Jobs for the review of single trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.operators.model import TreeParams
from roadlens.plans import review
from roadlens.schema import MODEL_FEATURES


def test_doubts_fall_on_flipped_labels(spark):
    """Made-up trips whose danger shows in one feature; every twentieth label is turned round."""
    flipped = F.expr("id % 20 = 7")
    danger = F.expr("id % 3 = 0")
    trips = spark.range(400).select(F.format_string("t%03d", "id").alias("bookingID"), *[(F.when(danger, 5.0).otherwise(1.0) if c == "speed_std" else F.expr("id % 7 / 7D")).alias(c) for c in MODEL_FEATURES],
                                    (danger != flipped).cast("int").alias("label"), flipped.alias("flipped"))
    got = review.audit_labels(trips.drop("flipped"), TreeParams(rounds=20, learning_rate=0.3))
    assert got.join(trips.select("bookingID", "flipped"), "bookingID").where("doubtful <> flipped").count() == 0
    assert sorted(r["count"] for r in got.groupBy("label", "fold").count().collect())[0] > 0 and got.count() == 400
    one_class = review.audit_labels(trips.drop("flipped").withColumn("label", F.lit(1)), TreeParams(rounds=2))
    assert one_class.where("score IS NULL AND NOT doubtful").count() == 400
    assert review.audit_labels(trips.drop("flipped").limit(0)).count() == 0
