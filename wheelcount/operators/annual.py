"""Annual average daily traffic, comparable between fully and partly counted years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs of calendar month and weekday that a year must have to be complete.
PAIRS_A_YEAR = 12 * 7


def annual_average_daily_traffic(repaired: DataFrame) -> DataFrame:
    """``site_id, year, days, aadt, method`` of every year with traffic; days without it are outages.

    A year with a day in each pair of month and weekday is ``observed``: the mean of the pairs'
    means, so no season or weekday weighs more for being counted more often. Any other year is
    ``factored``: its days are judged by how busy the same dates were, beside their own average,
    at the sites counted all year. ``none`` if no such site has any of the dates.
    """
    year = ["site_id", "year"]
    days = repaired.where("total > 0").select("site_id", "date", "total", F.year("date").alias("year"))
    pairs = days.groupBy(*year, F.month("date").alias("month"), F.weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("total").alias("mean")
    )
    years = pairs.groupBy(*year).agg(
        F.sum("days").alias("days"), (F.count(F.lit(1)) == PAIRS_A_YEAR).alias("complete"), F.avg("mean").alias("observed")
    )
    complete = years.where("complete").select(*year, "observed")
    busy = days.join(complete, year).groupBy("date").agg(F.avg(F.col("total") / F.col("observed")).alias("factor"))
    factored = days.join(busy, "date").groupBy(*year).agg((F.sum("total") / F.sum("factor")).alias("factored"))
    return years.join(factored, year, "left").select(
        *year,
        "days",
        F.when(F.col("complete"), F.col("observed")).otherwise(F.col("factored")).alias("aadt"),
        F.when(F.col("complete"), "observed").when(F.col("factored").isNotNull(), "factored").otherwise("none").alias("method"),
    )
