"""Learned models over the clickstream, trained and applied with Spark ML.

* Customer segments: k-means over log-scaled, standardised recency,
  frequency and units.
* Product recommendations: implicit-feedback ALS over purchases and product
  views, keyed by the customer dimension's dense keys.
* Checkout propensity: logistic regression on what a device did in its
  earlier sessions and when the session starts, evaluated on held-out
  devices.

Every fit is distributed (features are DataFrame columns, the estimators are
Spark ML's); nothing is collected to the driver beyond model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemstar.functions.columns import digits_to_long, present
from gemstar.operators.analytics import session_events, sessionize
from gemstar.operators.keys import dense_keys
from gemstar.operators.matches import best_matches
from gemstar.operators.staging import CHECKOUT_SUCCESS
from gemstar.runtime import new_run_dir
from gemstar.sources.writers import read_back, write_table

SEED = 7

# ---------------------------------------------------------------- segments

RFM_FEATURES = ["recency_days", "frequency", "units"]


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Assign each customer a segment; columns: customer_id, segment, the three
    measures and the distance to the segment's centre (in scaled units)."""
    logged = rfm.select("customer_id", *RFM_FEATURES,
                        *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in RFM_FEATURES])
    assembler = VectorAssembler(inputCols=[f"_l_{c}" for c in RFM_FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    scored = model.transform(logged)
    centers = model.stages[-1].clusterCenters()
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(center_col, F.col("segment") + 1),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("customer_id", F.col("segment").cast("bigint").alias("segment"),
                         *RFM_FEATURES, dist.alias("distance"), feats.alias("features"))


# --------------------------------------------------------- recommendations

PURCHASE_WEIGHT = 3.0
VIEW_WEIGHT = 1.0


def interactions(stg: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Implicit feedback per (customer key, product): weighted purchases and views."""
    customers = dim_customer.filter(F.col("customer_key") > 0).select("customer_key", "customer_id")
    known = stg.filter(present(F.col("customer_id")))
    bought = (known.filter((F.col("event_type") == CHECKOUT_SUCCESS) & F.col("product_id").isNotNull())
              .select("customer_id", "product_id",
                      (F.coalesce(F.col("quantity"), F.lit(1)) * PURCHASE_WEIGHT).alias("w")))
    viewed = (known.filter(F.col("event_type") == "view_product_detail")
              .select("customer_id", digits_to_long(F.col("viewing_product_id")).alias("product_id"),
                      F.lit(VIEW_WEIGHT).alias("w"))
              .filter(F.col("product_id").isNotNull()))
    scores = bought.unionByName(viewed).groupBy("customer_id", "product_id").agg(
        F.sum("w").alias("strength"))
    return scores.join(customers, "customer_id")


def product_recommendations(stg: DataFrame, dim_customer: DataFrame, k: int = 10,
                            rank: int = 16, seed: int = SEED) -> DataFrame:
    """Top ``k`` products per customer that they have not bought yet.

    Columns: customer_id, rank, product_id, score.
    """
    known = interactions(stg, dim_customer)
    # The model takes 32-bit item numbers; product ids may be longer.
    items = dense_keys(known.select("product_id").distinct(), "product_id", "item").select(
        F.col("item").cast("int").alias("item"), "product_id")
    data = known.join(items, "product_id").select(
        F.col("customer_key").cast("int").alias("user"), "item", "strength", "customer_id")
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=rank, regParam=0.05, alpha=10.0, maxIter=10, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    bought = (stg.filter((F.col("event_type") == CHECKOUT_SUCCESS) & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct())
    users = data.select("user", "customer_id").distinct()
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_owned"))
    # Ask for k plus the products a customer already owns, so k new ones
    # remain after removing them.
    depth = users.join(owned, "customer_id", "left").groupBy(F.col("user").alias("id")).agg(
        (F.coalesce(F.max("_owned"), F.lit(0)) + k).alias("depth"))
    recs = best_matches(model.userFactors.join(depth, "id"), model.itemFactors)
    flat = recs.join(items, "item").drop("item")
    named = flat.join(users, "user").join(bought, ["customer_id", "product_id"], "left_anti")
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id"))
    return (named.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score"))


# ------------------------------------------------------ checkout propensity

PROPENSITY_EVENTS = ["view_product_detail", "select_product_option", "view_landing_page",
                     "add_to_cart_action", "view_shopping_cart", "search_box_action",
                     "product_detail_recommendation_visible", "back_to_product_action",
                     "checkout"]


def session_features(raw: DataFrame) -> DataFrame:
    """Per device session: what the device did in its earlier sessions.

    Per session, counts of each event type (one aggregation, combined
    map-side, so one endless session is not a hot spot); then running sums
    over the device's earlier sessions (a window per device holds one row
    per session, bounded by the time span, not by the event count).  Also
    the hour and weekday of the start, and the label ``converted``: the
    session holds a successful checkout.
    """
    tagged = sessionize(session_events(raw))
    kinds = PROPENSITY_EVENTS + [CHECKOUT_SUCCESS]
    per_session = tagged.groupBy("device_id", "session_start").agg(
        *[F.count_if(F.col("collection") == e).cast("double").alias(f"_all_{e}") for e in kinds],
        F.count(F.lit(1)).cast("double").alias("n_events"),
    ).withColumn("converted", (F.col(f"_all_{CHECKOUT_SUCCESS}") > 0).cast("double"))
    earlier = (Window.partitionBy("device_id").orderBy("session_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    history = [F.coalesce(F.sum(f"_all_{e}").over(earlier), F.lit(0.0)).alias(f"prior_{e}")
               for e in kinds]
    start = F.timestamp_seconds("session_start")
    return per_session.select(
        "device_id", "session_start", "converted", "n_events", *history,
        F.count(F.lit(1)).over(earlier).cast("double").alias("prior_sessions"),
        F.hour(start).cast("double").alias("hour"),
        F.dayofweek(start).cast("double").alias("weekday"))


# Model inputs: only what is known when the session starts.  Counts inside
# the session are left out: a session that opens with its checkout has no
# events before it, which would leak the label.
PROPENSITY_FEATURES = (["prior_sessions", "hour", "weekday"]
                       + [f"prior_{e}" for e in PROPENSITY_EVENTS + [CHECKOUT_SUCCESS]])


def checkout_propensity(raw: DataFrame, test_fraction: float = 0.25, seed: int = SEED
                        ) -> tuple[DataFrame, float]:
    """Score every session's chance of ending in a checkout.

    Sessions are split into training and held-out parts by a hash of the
    device, so one device's sessions stay on one side.  Returns the scored
    sessions (device_id, session_start, split, converted, probability,
    predicted) and the held-out area under the ROC curve.  ``predicted``
    flags sessions whose probability reaches the training conversion rate.
    """
    # Fitting and scoring pass over the sessions many times; they are built once.
    path = new_run_dir(raw.sparkSession, "session-features")
    write_table(session_features(raw), path)
    feats = read_back(raw.sparkSession, path)
    cols = PROPENSITY_FEATURES
    logged = feats.select("device_id", "session_start", "converted",
                          *[F.log1p(F.col(c)).alias(c) for c in cols])
    bucket = F.pmod(F.xxhash64("device_id", F.lit(seed)), F.lit(1000)) / 1000.0
    split = F.when(bucket < test_fraction, "test").otherwise("train")
    data = logged.withColumn("split", split)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50,
                           regParam=0.01)])
    train = data.filter(F.col("split") == "train")
    model = pipeline.fit(train)
    base_rate = train.agg(F.avg("converted")).first()[0] or 0.5
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(
        scored.filter(F.col("split") == "test"))
    probability = vector_to_array("probability")[1]
    out = scored.select(
        "device_id", F.timestamp_seconds("session_start").alias("session_start"), "split",
        F.col("converted").cast("boolean").alias("converted"),
        probability.alias("probability"),
        (probability >= F.lit(base_rate)).alias("predicted"))
    return out, auc
