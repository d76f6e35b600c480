"""Scoring a live stream of requests while newly released models take over.

The release log is read anew for every micro-batch, so a new release needs no
restart. Each request is scored with the release that was current when it was
received, whichever batch it falls into, and names it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions import rules
from basketlens.functions.rounding import round_money
from basketlens.operators.scoring import validate_requests, with_clv
from basketlens.sources.commits import commit, committed, read_all
from basketlens.streaming.history import finite

SCORES = (
    "request_id bigint, release bigint, model_used string, confidence double, customer_cluster int, error string, "
    "current_purchase_value double, estimated_clv double, value_tier string"
)


def usable_releases(releases: DataFrame) -> DataFrame:
    """Releases that were written completely: finite means, positive scales, and centres of two finite numbers."""
    numbers = [finite(F.col(f"{feature}_{what}")) for feature in ("quantity", "price") for what in ("mean", "scale")]
    scaled = (F.col("quantity_scale") > 0) & (F.col("price_scale") > 0)
    whole = F.forall("centers", lambda c: F.coalesce((F.size(c) == 2) & finite(F.get(c, F.lit(0))) & finite(F.get(c, F.lit(1))), F.lit(False)))
    usable = scaled & whole & (F.size("centers") > 0)
    for number in numbers:
        usable = usable & number
    return releases.where(F.coalesce(usable, F.lit(False)))


def _nearest(quantity: Column, price: Column) -> Column:
    """Position of the release's centre nearest to the standardised purchase; ties go to the lower one."""
    q = (quantity - F.col("quantity_mean")) / F.col("quantity_scale")
    p = (price - F.col("price_mean")) / F.col("price_scale")

    def placed(centre: Column, position: Column) -> Column:
        dq, dp = q - centre[0], p - centre[1]
        return F.struct((dq * dq + dp * dp).alias("distance"), position.alias("position"))

    return F.array_min(F.transform("centers", placed))["position"].cast("int")


def score(requests: DataFrame, releases: DataFrame) -> DataFrame:
    """Lifetime-value scores of requests (request_id, received_at, body), each by its current release.

    Among releases of one moment the highest number counts. The log has one row
    per release, so its times travel in the plan and its models in a broadcast.
    """
    usable = usable_releases(releases)
    times = usable.select(F.unix_micros("released_at").alias("at"), "release").orderBy("at", "release").collect()
    validated = validate_requests(requests.select("request_id", "received_at", "body"))
    if times:
        earlier = F.size(F.filter(F.lit([t.at for t in times]), lambda at: at <= F.unix_micros("received_at")))
        release = F.get(F.lit([t.release for t in times]), earlier - 1)
    else:
        release = F.lit(None).cast("bigint")
    matched = validated.withColumn("release", release).join(F.broadcast(usable.drop("released_at")), "release", "left")
    error = F.coalesce("error", F.when(F.col("release").isNull(), F.lit("no model was released yet")))
    scored = with_clv(matched.withColumn("error", error).withColumn("customer_cluster", _nearest(F.col("quantity"), F.col("price"))))
    clv = F.col("_met.estimated_clv")
    columns = {
        "release": F.col("release"),
        "model_used": F.col("model"),
        "confidence": F.col("silhouette_score"),
        "customer_cluster": F.col("customer_cluster"),
        "error": F.col("error"),
        "current_purchase_value": round_money(F.col("_v")),
        "estimated_clv": round_money(clv),
        "value_tier": rules.value_tier(clv),
    }
    valid = F.col("error").isNull()
    return scored.select("request_id", *[c if name == "error" else F.when(valid, c).alias(name) for name, c in columns.items()])


def start_scoring(
    requests: DataFrame, read_releases: Callable[[], DataFrame], folder: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Append the scores of each micro-batch under ``folder``; ``trigger=None`` scores what is available, then stops.

    ``read_releases`` returns the release log as it is now. A batch is committed
    under its number, so a restart scores no request twice.
    """

    def append(batch: DataFrame, number: int) -> None:
        if number not in committed(batch.sparkSession, folder):
            commit({"scores": score(batch, read_releases())}, folder, number)

    writer = requests.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_all(spark, folder, "scores", SCORES)
