"""How far revenue forecasts made at each month end would have missed what was sold.

Each forecast is a straight line through twelve months of daily revenue. The
twelve-month fits overlap, so every month's days are summed up once, exactly,
and a fit adds up the sums of its months. Ordinals count a shop's days with
sales over its whole history; taking a window's first ordinal off afterwards
gives the same line as numbering its days anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.timefns import month_number
from storelens.operators.forecast import FORECAST_DAYS

MONTHS = 12
EXACT = "decimal(38,0)"


def month_end_trends(daily: DataFrame) -> DataFrame:
    """Per shop and month with sales: the line fitted to the twelve months that end with it.

    ``daily`` has one row per shop and day with sales. Columns: shop_id, month,
    days, last_date, slope, intercept; the line is null below two priced days.
    """
    x = (F.row_number().over(Window.partitionBy("shop_id").orderBy("date")) - 1).cast(EXACT)
    cents = (F.col("revenue") * 100).cast(EXACT)
    priced = daily.withColumn("x", x).withColumn("y", cents).withColumn("fx", F.when(F.col("y").isNotNull(), F.col("x")))
    total = lambda value: F.sum(value).cast(EXACT)
    months = priced.groupBy("shop_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.max("date").alias("last_date"), F.min("x").alias("first"), F.count("y").alias("n"),
        total("fx").alias("sx"), total(F.col("fx") * F.col("fx")).alias("sxx"), total("y").alias("sy"),
        total(F.col("fx") * F.col("y")).alias("sxy"))
    year = Window.partitionBy("shop_id").orderBy(month_number("month")).rangeBetween(1 - MONTHS, 0)
    fits = months.select("shop_id", "month", "last_date", F.min("first").over(year).alias("first"), F.sum("days").over(year).alias("days"),
                         *(F.sum(c).over(year).cast(EXACT).alias(c) for c in ("n", "sx", "sxx", "sy", "sxy")))
    first, n, sx, sxx, sy, sxy = (F.col(c) for c in ("first", "n", "sx", "sxx", "sy", "sxy"))
    fits = fits.select("shop_id", "month", "last_date", "days", "n", "sy", (sx - first * n).cast(EXACT).alias("sx"),
                       (sxx - first * sx * 2 + first * first * n).cast(EXACT).alias("sxx"), (sxy - first * sy).cast(EXACT).alias("sxy"))
    below = ((n * sxx - sx * sx) * 100).cast("double")
    return fits.select("shop_id", "month", "days", "last_date", F.when(n >= 2, (n * sxy - sx * sy).cast("double") / below).alias("slope"),
                       F.when(n >= 2, (sy * sxx - sx * sxy).cast("double") / below).alias("intercept"))


def forecast_backtest(daily: DataFrame) -> DataFrame:
    """Per shop and month: mean absolute error of its 60-day forecasts on later days with priced sales."""
    ahead = month_end_trends(daily).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))))
    ahead = ahead.withColumn("date", F.date_add("last_date", F.col("i") + 1))
    actual = daily.where("revenue is not null").select("shop_id", "date", F.col("revenue").cast("double").alias("actual"))
    missed = [F.avg(F.abs(F.col("actual") - (F.col("intercept") + F.col("slope") * (F.col("days") + step * F.col("i"))))).alias(name)
              for step, name in ((2, "published_error"), (1, "step_one_error"))]
    return ahead.where("slope is not null").join(actual, ["shop_id", "date"]).groupBy("shop_id", "month").agg(
        F.count("*").alias("days"), F.avg("actual").alias("mean_revenue"), *missed)
