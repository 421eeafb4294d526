"""Learning jobs over the loaded star: customer groups, loss prediction, forecasts, recommendations.

All of them are Spark jobs: features are built with joins and aggregates,
models are Spark ML estimators (distributed), and forecasts and
recommendations are joins and aggregates over per-month and per-pair tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import running_total
from orderlens.sources.tables import Star

CLUSTER_FEATURES = ["log_revenue", "margin_pct", "avg_discount_pct", "orders_per_month"]


def customer_features(fact: DataFrame) -> DataFrame:
    """Per customer: revenue, margin, discount habit and order frequency (orders per active month)."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("_profit"),
            F.avg(F.col("discount").cast("double")).alias("_discount"),
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )
    months = F.floor(F.months_between("_last", "_first")) + 1
    return per_customer.select(
        "customer_id",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.coalesce(F.try_divide(F.col("_profit").cast("double") * 100, F.col("revenue").cast("double")), F.lit(0.0))
        .alias("margin_pct"),
        F.coalesce(F.col("_discount") * 100, F.lit(0.0)).alias("avg_discount_pct"),
        F.coalesce(F.col("orders") / months, F.lit(0.0)).alias("orders_per_month"),
    )


def fit_customer_clusters(fact: DataFrame, k: int = 4, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Standardise the customer features and fit k-means; returns the model and the scored customers.

    For the distances each feature is held within its 2nd and 98th percentile;
    otherwise one bulk account or one extreme margin would take a group for itself.
    """
    features = customer_features(fact)
    limits = features.approxQuantile(CLUSTER_FEATURES, [0.02, 0.98], 0.001)
    for name, (low, high) in zip(CLUSTER_FEATURES, limits):
        features = features.withColumn(f"_{name}", F.greatest(F.least(F.col(name), F.lit(high)), F.lit(low)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in CLUSTER_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(features)
    return model, model.transform(features)


def customer_clusters(star: Star, k: int = 4, seed: int = 7) -> DataFrame:
    """Each customer's behaviour group (k-means over revenue, margin, discount habit and frequency)."""
    _, scored = fit_customer_clusters(star.fact_orders, k, seed)
    return scored.select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "revenue",
        F.round("margin_pct", 2).alias("margin_pct"),
        F.round("avg_discount_pct", 2).alias("avg_discount_pct"),
        F.round("orders_per_month", 4).alias("orders_per_month"),
    )


LOSS_CATEGORIES = ["category", "sub_category", "segment", "region", "ship_mode"]


def loss_features(star: Star) -> DataFrame:
    """Fact lines with what is known before shipping: discount, product, segment, region and ship mode."""
    customers = (
        star.dim_customer.select("customer_id", "segment_id", "region_id")
        .join(star.dim_segment.select("segment_id", "segment"), "segment_id", "left")
        .join(star.dim_region.select("region_id", "region"), "region_id", "left")
        .select("customer_id", "segment", "region")
    )
    lines = (
        star.fact_orders.join(customers, "customer_id", "left")
        .join(star.dim_product.select("product_id", "category", "sub_category"), "product_id", "left")
        .join(star.dim_ship_mode.select("ship_mode_id", "ship_mode"), "ship_mode_id", "left")
    )
    return lines.select(
        "row_id",
        F.col("is_loss").cast("double").alias("label"),
        F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount"),
        F.col("discount").isNull().cast("double").alias("discount_missing"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in LOSS_CATEGORIES],
    )


def _held_out(seed: int, fraction: float):
    unit = F.pmod(F.xxhash64(F.col("row_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < fraction


def fit_loss_classifier(star: Star, held_out: float = 0.2, seed: int = 11) -> tuple[PipelineModel, DataFrame]:
    """Fit a logistic regression on the lines outside a hashed held-out share; score every line."""
    lines = loss_features(star).withColumn("held_out", _held_out(seed, held_out))
    indexer = StringIndexer(inputCols=[*LOSS_CATEGORIES, "discount_band_ix"],
                            outputCols=[*(f"_{c}_ix" for c in LOSS_CATEGORIES), "_band_ix"], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_{c}_ix" for c in LOSS_CATEGORIES],
                            outputCols=[f"_{c}_vec" for c in LOSS_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["discount", "discount_missing", *[f"_{c}_vec" for c in LOSS_CATEGORIES]], outputCol="_features"
    )
    banded = lines.withColumn("discount_band_ix", F.floor(F.col("discount") * 20).cast("string"))
    band_encoder = OneHotEncoder(inputCols=["_band_ix"], outputCols=["_band_vec"], handleInvalid="keep")
    assembler.setInputCols(assembler.getInputCols() + ["_band_vec"])
    classifier = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.001)
    pipeline = Pipeline(stages=[indexer, encoder, band_encoder, assembler, classifier])
    model = pipeline.fit(banded.where(~F.col("held_out")))
    return model, model.transform(banded)


def loss_line_classifier(star: Star, held_out: float = 0.2, seed: int = 11) -> DataFrame:
    """Probability that each fact line loses money, from a model trained without the held-out lines."""
    _, scored = fit_loss_classifier(star, held_out, seed)
    return scored.select(
        "row_id",
        F.col("held_out"),
        F.col("label").cast("int").alias("is_loss"),
        F.get(vector_to_array("probability"), 1).alias("loss_probability"),
        (F.col("prediction") == 1.0).alias("predicted_loss"),
    )


def category_monthly_revenue(star: Star) -> DataFrame:
    """Revenue per product category and calendar month (a month index for arithmetic)."""
    per_product = (
        star.fact_orders.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("product_id", "order_year", "order_month")
        .agg(F.sum("sales").alias("_s"))
    )
    joined = per_product.join(star.dim_product.select("product_id", "category"), "product_id", "left")
    monthly = joined.groupBy("category", "order_year", "order_month").agg(F.sum("_s").alias("revenue"))
    return monthly.withColumn("month_index", F.col("order_year") * 12 + F.col("order_month") - 1)


def monthly_revenue_forecast(star: Star, horizon: int = 3, as_of: int | None = None) -> DataFrame:
    """Next ``horizon`` months of revenue per category: the same month a year earlier times recent growth.

    Growth is the category's revenue over its last twelve months divided by
    the twelve months before (1 when there is no earlier year).  ``as_of``
    (a month index, year * 12 + month - 1) forecasts from the months up to it
    only, to measure the method on months already known.  All categories are
    forecast for the same months, those after the latest one with any sale;
    products without a category form one of their own.
    """
    monthly = category_monthly_revenue(star)
    if as_of is not None:
        monthly = monthly.where(F.col("month_index") <= as_of)
    last = as_of if as_of is not None else monthly.agg(F.max("month_index")).first()[0]
    windowed = monthly.withColumn("_last", F.lit(last).cast("int")).groupBy("category", "_last").agg(
        F.sum(F.when(F.col("month_index") > F.col("_last") - 12, F.col("revenue"))).alias("_recent"),
        F.sum(F.when((F.col("month_index") <= F.col("_last") - 12) & (F.col("month_index") > F.col("_last") - 24),
                     F.col("revenue"))).alias("_before"),
    )
    growth = windowed.select(
        "category", "_last",
        F.coalesce(F.try_divide(F.col("_recent").cast("double"), F.col("_before").cast("double")), F.lit(1.0))
        .alias("growth"),
    )
    targets = growth.select("category", "growth",
                            F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("month_index"))
    base = monthly.select(F.col("category").alias("_category"), (F.col("month_index") + 12).alias("_month"),
                          F.col("revenue").alias("_same_month_last_year"))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("month_index") == F.col("_month"))
    forecast = targets.join(base, same, "left")
    return forecast.select(
        "category",
        (F.floor(F.col("month_index") / 12)).cast("int").alias("order_year"),
        (F.pmod(F.col("month_index"), F.lit(12)) + 1).cast("int").alias("order_month"),
        (F.col("_same_month_last_year").cast("double") * F.col("growth")).cast("decimal(20,2)").alias(
            "forecast_revenue"),
        F.round("growth", 4).alias("growth"),
    )


def _numbered(values: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column with a dense number each, for models that need numbers as keys."""
    distinct = values.select(column).distinct().withColumn("_one", F.lit(1))
    return running_total(distinct, [F.col(column)], "_one").select(column, F.col("rank").cast("int").alias(f"_{column}"))


def taste_groups(bought: DataFrame, groups: int = 12, seed: int = 7) -> DataFrame:
    """Customers grouped by what they buy: ``customer_id`` and ``taste``.

    ``bought`` has one row per customer and product.  A factorisation gives
    each customer a short vector, near to those of customers who buy similar
    products (not necessarily the same ones); k-means groups their directions.
    """
    customers = _numbered(bought, "customer_id")
    numbered = bought.join(customers, "customer_id").join(_numbered(bought, "product_id"), "product_id")
    als = ALS(userCol="_customer_id", itemCol="_product_id", ratingCol="_bought", implicitPrefs=True, alpha=10.0,
              rank=12, regParam=0.1, maxIter=10, seed=seed)
    factors = als.fit(numbered.withColumn("_bought", F.lit(1.0))).userFactors
    vectors = factors.select(F.col("id").alias("_customer_id"), array_to_vector("features").alias("_factors"))
    model = Pipeline(stages=[
        Normalizer(inputCol="_factors", outputCol="_direction"),
        KMeans(featuresCol="_direction", predictionCol="taste", k=groups, seed=seed, maxIter=30),
    ]).fit(vectors)
    return model.transform(vectors).join(customers, "_customer_id").select("customer_id", "taste")


def product_recommendations(purchases: DataFrame, k: int = 5, groups: int = 12) -> DataFrame:
    """Up to ``k`` products per customer that customers of similar taste buy and this one has not bought yet.

    Products are ranked by how many customers of the taste group bought them
    (``buyers``).  A customer who owns n products finds the best k others
    within the group's first n + k, so no customer meets the whole range.
    Purchases without a customer or product are left out.
    """
    bought = purchases.select("customer_id", "product_id").dropna().distinct()
    if bought.isEmpty():
        return bought.selectExpr("customer_id", "1 AS rank", "product_id", "1L AS buyers")
    tastes = taste_groups(bought, groups)
    liked = bought.join(tastes, "customer_id").groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # One row per group and product: a window over the range of products, not over purchases.
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.col("buyers").desc(), "product_id"))
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_owned")).join(tastes, "customer_id")
    offered = owned.join(liked.withColumn("_place", place), "taste").where(F.col("_place") <= F.col("_owned") + k)
    fresh = offered.join(bought, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("_place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "buyers")
