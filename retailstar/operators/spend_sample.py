"""Customers sampled by what they spend, so that revenue can be estimated from the sample.

Each customer gets the priority ``spend / u``, with ``u`` between 0 and 1 from a hash of seed and
id, and those with the highest priorities are drawn.  The highest priority left out is the least
revenue that a drawn customer stands for; who spends more stands for their own spend.  Sums of these
estimates are right on average for every group of customers.

The priority that separates the two is found through a histogram, so no task orders all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.money import to_price
from retailstar.operators.extract import sample_hash
from retailstar.schemas import MONEY_SUM_TYPE, PRICE_LIMIT

STEPS = 4096  # of the histogram, for each doubling of the priority
HASH_DIGITS = 13  # 52 bits, which a double holds exactly


def customer_spend(purchases: DataFrame) -> DataFrame:
    """``customer_id``, ``lines`` and ``spend`` over the lines with a customer and a valid price."""
    counted = purchases.where(F.col("customer_id").isNotNull() & (F.col("price") >= 0) & (F.col("price") < PRICE_LIMIT))
    return counted.groupBy("customer_id").agg(F.count("*").alias("lines"), F.sum(to_price("price", wide=True)).cast(MONEY_SUM_TYPE).alias("spend"))


def spend_weighted_sample(customers: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``floor(n * fraction)`` of the ``n`` rows of ``customers`` with a ``spend`` above 0, each with the
    ``estimated_revenue`` it stands for.  ``customers`` is read several times."""
    drawn = F.conv(F.substring(sample_hash(F.col("customer_id"), seed), 1, HASH_DIGITS), 16, 10).cast("double")
    ranked = (customers.where("spend > 0")
              .withColumn("priority", F.col("spend").cast("double") / ((drawn + 1) / F.lit(float(16 ** HASH_DIGITS))))
              .withColumn("step", F.floor(F.log2("priority") * STEPS)))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over the histogram only
    steps = (ranked.groupBy("step").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(above))
             .withColumn("kept", F.floor(F.sum("n").over(Window.partitionBy()) * F.lit(float(fraction)))))
    # The step that holds the first customer left out; none if all are drawn.
    cut = steps.where("upto > kept").orderBy(F.desc("step")).first()
    columns = [*customers.columns, F.greatest(F.col("spend").cast("double"), F.col("least")).alias("estimated_revenue")]
    if cut is None:
        return ranked.withColumn("least", F.lit(0.0)).select(columns)
    place = cut["kept"] - (cut["upto"] - cut["n"]) + 1
    least, last = (ranked.where(F.col("step") == cut["step"]).orderBy(F.desc("priority"), "customer_id").limit(place)
                   .orderBy("priority", F.desc("customer_id")).select("priority", "customer_id").first())
    inside = (F.col("priority") > least) | ((F.col("priority") == least) & (F.col("customer_id") < last))
    return ranked.where(inside).withColumn("least", F.lit(least)).select(columns)
