"""How likely each customer is to buy again soon, learned from what earlier customers did.

Every shop has its own logistic regression on a customer's orders, days since
the last one and spend. It is fitted by Newton steps: Spark sums up the slope
and curvature of all customers of a shop, partly before the shuffle, and only
these few sums per shop are solved in Python. Shops whose fit has settled
drop out of later steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import materialize

DAYS = 60
PENALTY = 0.001
# A fit has settled when its next step would move no coefficient further than this.
SETTLED = 1e-9
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]
STATE = "shop_id long, best array<double>, loss double, step array<double>, settled boolean"


def customers_on(sold: DataFrame, day: dt.date) -> DataFrame:
    """Customers with sales in the calendar year before ``day``: shop_id, customer_id, orders, recency, spend.

    ``sold`` holds sales lines with their calendar ``date``.
    """
    year = sold.where((F.col("date") >= F.add_months(F.lit(day), -12)) & (F.col("date") < F.lit(day)))
    return year.groupBy("shop_id", "customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.date_diff(F.lit(day), F.max("date")).alias("recency"),
        F.coalesce(F.sum("line_value"), F.lit(0)).cast("decimal(38,2)").alias("spend"))


def with_features(customers: DataFrame) -> DataFrame:
    """The customers with ``x0`` to ``x3``: one, and the logarithms of orders, recency and spend."""
    spend = F.greatest(F.col("spend").cast("double"), F.lit(0.0))
    return customers.withColumns(
        {"x0": F.lit(1.0), "x1": F.log1p("orders"), "x2": F.log1p("recency"), "x3": F.log1p(spend)})


def _z(weights: str) -> Column:
    return sum((F.col(weights)[i] * F.col(f"x{i}") for i in range(4)), F.lit(0.0))


def _next_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per shop: keep the last step if it lowered the loss and find the next one, else halve it."""
    ridge = np.array([0.0, PENALTY, PENALTY, PENALTY])
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            best, step = np.array(r.best), np.array(r.step)
            at = best + step
            loss = r.log_loss / r.n + ridge @ at**2
            if loss <= r.loss:
                curve = np.zeros((4, 4))
                for (i, j), value in zip(PAIRS, r.curves):
                    curve[i, j] = curve[j, i] = value / r.n
                slope = np.array(r.slopes) / r.n + 2 * ridge * at
                best, step = at, -np.linalg.lstsq(curve + 2 * np.diag(ridge), slope, rcond=None)[0]
            else:
                loss, step = r.loss, step / 2
            out.append((r.shop_id, best, loss, step, bool(np.abs(step).max() < SETTLED)))
        yield pd.DataFrame(out, columns=["shop_id", "best", "loss", "step", "settled"])


def fit(seen: DataFrame) -> DataFrame:
    """``shop_id, weights`` that minimise the mean log loss plus the penalty on all weights but the first.

    ``seen`` has ``shop_id``, ``x0`` to ``x3`` and ``bought`` (0 or 1), with both values in every shop.
    """
    zeros = F.array(*[F.lit(0.0)] * 4)
    open_fits = seen.select("shop_id").distinct().select(
        "shop_id", zeros.alias("best"), F.lit(float("inf")).alias("loss"), zeros.alias("step"), F.lit(False).alias("settled"))
    done = []
    while True:
        at = open_fits.withColumn("at", F.zip_with("best", "step", lambda b, s: b + s)).select("shop_id", "at")
        rows = seen.join(at, "shop_id").withColumn("z", _z("at")).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        p, z, bought = F.col("p"), F.col("z"), F.col("bought")
        sums = rows.groupBy("shop_id").agg(
            F.count("*").alias("n"),
            F.sum(F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - bought * z).alias("log_loss"),
            F.array(*(F.sum((p - bought) * F.col(f"x{i}")) for i in range(4))).alias("slopes"),
            F.array(*(F.sum(p * (1 - p) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in PAIRS)).alias("curves"))
        fits = materialize(open_fits.join(sums, "shop_id").mapInPandas(_next_steps, STATE))
        done.append(fits.where("settled").select("shop_id", F.col("best").alias("weights")))
        open_fits = fits.where("not settled")
        if open_fits.isEmpty():
            break
    settled = done[0]
    for more in done[1:]:
        settled = settled.union(more)
    return settled


def repurchase_scores(sold: DataFrame, day: dt.date) -> DataFrame:
    """Per customer on ``day``: orders, recency, spend and the chance to buy within 60 days.

    A shop learns from its customers 60 days earlier. If all or none of them
    bought again, the chance is 1 or 0; if it had none, it is null.
    """
    then = day - dt.timedelta(days=DAYS)
    buyers = sold.where((F.col("date") >= F.lit(then)) & (F.col("date") < F.lit(day))).select("shop_id", "customer_id").distinct()
    seen = with_features(customers_on(sold, then)).join(buyers.withColumn("again", F.lit(1)), ["shop_id", "customer_id"], "left")
    seen = materialize(seen.select("shop_id", *(f"x{i}" for i in range(4)), F.coalesce("again", F.lit(0)).alias("bought")))
    shares = materialize(seen.groupBy("shop_id").agg(F.avg("bought").alias("share")))
    weights = fit(seen.join(shares.where("share > 0 and share < 1"), "shop_id", "left_semi"))
    now = with_features(customers_on(sold, day)).join(shares, "shop_id", "left").join(weights, "shop_id", "left")
    score = F.when(F.col("share").isin(0.0, 1.0), F.col("share")).otherwise(1 / (1 + F.exp(-_z("weights"))))
    return now.select("shop_id", "customer_id", "orders", "recency", "spend", score.alias("score"))
