"""How far the features of incoming payments have moved from those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.timeutil import utc_date
from paysentry.operators.ingest import VALID, inspect_messages
from paysentry.plans.pipeline import distinct_messages
from paysentry.schemas import FEATURES
from paysentry.session import ensure_checkpoint_dir


def _values(df: DataFrame, day, is_payment: bool) -> DataFrame:
    """One row per feature value: ``day, feature, x`` and whether it counts as payment or example."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) + F.lit(0.0)).alias("x")) for c in FEATURES])
    return (df.select(day.alias("day"), F.explode(pairs).alias("v"))
            .select("day", "v.feature", "v.x", F.lit(int(is_payment)).alias("pay"), F.lit(int(not is_payment)).alias("ex")))


def feature_drift(messages: DataFrame, examples: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per UTC day and feature, the largest distance between two cumulative distributions.

    One is that of the day's valid payments, the other that of the training ``examples``
    (the two-sample Kolmogorov-Smirnov distance).  It is reached at a payment's value or just below
    one, so both shares are needed there only.  They come from running counts over all values in
    order: equal values are counted first, the rest is dealt into ranges of values, and each
    range adds the totals of the ranges before it.  No day or feature is sorted in one task.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = inspect_messages(messages).filter(F.col("outcome") == VALID)
    payments = distinct_messages(valid.select("seq", "event_time", *FEATURES))
    values = (_values(payments, utc_date(F.col("event_time")), True)
              .unionByName(_values(examples, F.lit(None).cast("date"), False)))
    counts = (values.groupBy("feature", "day", "x").agg(F.sum("pay").alias("pay"), F.sum("ex").alias("ex"))
              .repartitionByRange(n, "feature", "x").withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))

    totals = counts.groupBy("feature", "_range", "day").agg(F.sum("pay").alias("pay"), F.sum("ex").alias("ex"))
    by_range = Window.partitionBy("feature").orderBy("_range")
    by_day = Window.partitionBy("feature", "day")
    before = (totals
              .withColumn("_ex_before", F.coalesce(F.sum("ex").over(by_range.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_ex_all", F.sum("ex").over(Window.partitionBy("feature")))
              .withColumn("_pay_before", F.sum("pay").over(by_day.orderBy("_range")) - F.col("pay"))
              .withColumn("payments", F.sum("pay").over(by_day))
              .filter(F.col("day").isNotNull() & (F.col("_ex_all") > 0))
              .select("feature", "day", "_range", "_ex_before", "_ex_all", "_pay_before", "payments"))

    in_order = Window.partitionBy("_range", "feature").orderBy("x")
    of_day = Window.partitionBy("_range", "feature", "day").orderBy("x")
    running = (counts
               .withColumn("_ex_upto", F.sum("ex").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
               .withColumn("_ex_here", F.sum("ex").over(in_order.rangeBetween(0, 0)))
               .withColumn("_pay_upto", F.sum("pay").over(of_day))
               .filter(F.col("day").isNotNull())
               .join(before, ["feature", "day", "_range"]))
    ex_upto = F.col("_ex_before") + F.col("_ex_upto")
    pay_upto = F.col("_pay_before") + F.col("_pay_upto")
    at = F.abs(pay_upto / F.col("payments") - ex_upto / F.col("_ex_all"))
    below = F.abs((pay_upto - F.col("pay")) / F.col("payments") - (ex_upto - F.col("_ex_here")) / F.col("_ex_all"))
    return (running.groupBy("day", "feature")
            .agg(F.max("payments").alias("payments"), F.max(F.greatest(at, below)).alias("drift")))
