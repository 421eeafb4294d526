"""Learning jobs: nearest-centre assignment, held-out accuracy, forecast re-computed by hand, recommendation scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens import tasks
from orderlens.operators import learning
from orderlens.sources.tables import read_star, read_table


def test_customers_sit_in_their_nearest_cluster(spark, sf001):
    star = read_star(spark, sf001)
    model, scored = learning.fit_customer_clusters(star.fact_orders, k=4, seed=7)
    scaler, kmeans = model.stages[1], model.stages[2]
    rows = scored.select("_raw", "cluster").collect()
    x = np.array([r._raw.toArray() for r in rows])
    z = (x - scaler.mean.toArray()) / np.where(scaler.std.toArray() > 0, scaler.std.toArray(), 1.0)
    centers = np.array(kmeans.clusterCenters())
    nearest = np.argmin(((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert list(nearest) == [r.cluster for r in rows]
    out = tasks.customer_clusters(spark, sf001)
    assert out.count() == out.select("customer_id").distinct().count() == star.fact_orders.where(
        F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_loss_classifier_beats_the_majority_on_held_out_lines(spark, sf001):
    star = read_star(spark, sf001)
    _, scored = learning.fit_loss_classifier(star)
    held = scored.where(F.col("held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    stats = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                     F.avg("label").alias("loss_share"), F.count(F.lit(1)).alias("n")).first()
    assert stats.n > 0.1 * star.fact_orders.count()
    assert auc > 0.85
    assert stats.accuracy > max(stats.loss_share, 1 - stats.loss_share)
    out = tasks.loss_line_classifier(spark, sf001)
    assert out.count() == star.fact_orders.count()


def _forecast_by_hand(monthly: pd.DataFrame, last: int, horizon: int) -> dict:
    out = {}
    for category, g in monthly.groupby("category", dropna=False):
        category = None if pd.isna(category) else category
        rev = dict(zip(g.month_index, g.revenue.astype(float)))
        recent = sum(v for t, v in rev.items() if last - 12 < t <= last)
        before = [v for t, v in rev.items() if last - 24 < t <= last - 12]
        growth = recent / sum(before) if before and sum(before) != 0 else 1.0
        for t in range(last + 1, last + horizon + 1):
            base = rev.get(t - 12)
            out[(category, t // 12, t % 12 + 1)] = None if base is None else round(base * growth, 2)
    return out


def test_forecast_matches_the_method_and_tracks_a_known_quarter(spark, sf001):
    star = read_star(spark, sf001)
    monthly = learning.category_monthly_revenue(star).toPandas()
    last = int(monthly.month_index.max())
    cut = last - 3
    backtest = learning.monthly_revenue_forecast(star, horizon=3, as_of=cut).toPandas()
    by_hand = _forecast_by_hand(monthly[monthly.month_index <= cut], cut, 3)
    got = {(None if pd.isna(r.category) else r.category, r.order_year, r.order_month): (None if pd.isna(r.forecast_revenue) else float(r.forecast_revenue))
           for r in backtest.itertuples()}
    assert set(got) == set(by_hand)
    for key, value in by_hand.items():
        assert (got[key] is None and value is None) or abs(got[key] - value) <= 0.011, key
    actual = monthly[monthly.month_index > cut].assign(order_year=lambda d: d.month_index // 12,
                                                       order_month=lambda d: d.month_index % 12 + 1)
    merged = backtest.merge(actual, on=["category", "order_year", "order_month"])
    errors = (merged.forecast_revenue.astype(float) - merged.revenue.astype(float)).abs() / merged.revenue.astype(float)
    assert len(merged) > 0 and errors.mean() < 0.5
    assert tasks.monthly_revenue_forecast(spark, sf001).count() == 3 * monthly.category.nunique(dropna=False)


def test_customer_groups_hold_more_than_one_customer(spark, sf001):
    sizes = [r["count"] for r in tasks.customer_clusters(spark, sf001).groupBy("cluster").count().collect()]
    assert len(sizes) == 4 and min(sizes) >= 0.02 * sum(sizes)


def test_recommendations_find_held_out_purchases_better_than_best_sellers(spark, sf001):
    bought = read_table(spark, sf001, "card_purchases").select("customer_id", "product_id").dropna().distinct()
    hidden = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(5)) == 0
    known, later = bought.where(~hidden), bought.where(hidden)
    found = learning.product_recommendations(known).select("customer_id", "product_id").toPandas()
    assert found.groupby("customer_id").size().max() == 5 and not found.duplicated().any()
    known, later = known.toPandas(), later.toPandas()
    owned = known.groupby("customer_id").product_id.apply(set)
    best = known.product_id.value_counts().index
    sellers = pd.DataFrame([(c, p) for c, have in owned.items() for p in [x for x in best if x not in have][:5]], columns=["customer_id", "product_id"])
    assert found.merge(known).empty
    hits, plain = len(found.merge(later)), len(sellers.merge(later))
    print("held-out purchases found:", hits, "by best sellers:", plain, "of", len(later))
    assert hits > 1.2 * plain


def test_recommendations_of_nothing_are_empty(spark, sf0001):
    nothing = read_table(spark, sf0001, "card_purchases").limit(0)
    assert learning.product_recommendations(nothing).collect() == []
