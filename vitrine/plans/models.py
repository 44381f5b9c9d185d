"""Learned jobs: gender from first names, buyer segments, churn propensity,
brand recommendations and venue sales forecasts.

Training data are built with DataFrame aggregations; models come from Spark
MLlib or are count tables learned with grouped aggregations, so every step is
distributed.  Each job also reports its quality on held-out data.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.dates import timestamp_literal
from vitrine.functions.text import fold_to_ascii
from vitrine.plans import reports

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- gender model

def model_first_name(nome):
    """Trimmed name's text before the first space, lower case, folded to ASCII."""
    return F.lower(fold_to_ascii(F.substring_index(F.trim(nome), " ", 1)))


def _gender_counts(rows: DataFrame, key) -> DataFrame:
    return rows.groupBy(key.alias("k")).agg(
        F.count(F.when(F.col("genero") == presets.FEMALE, 1)).alias("nf"),
        F.count(F.when(F.col("genero") == presets.MALE, 1)).alias("nm"))


class GenderModel:
    """P(female) from first-name counts, backing off to 3-, 2- and 1-letter endings.

    Each level is a count table learned with one grouped aggregation; a name
    takes the most specific level with enough evidence, smoothed towards the
    next level's estimate.
    """

    LEVELS = [("name", None), ("end3", 3), ("end2", 2), ("end1", 1)]
    PRIOR_WEIGHT = 2.0

    def __init__(self, train: DataFrame):
        self.tables = {}
        for level, n in self.LEVELS:
            key = F.col("first_name") if n is None else F.substring(F.col("first_name"), -n, n)
            self.tables[level] = _gender_counts(train, key)
        totals = train.agg(F.count(F.when(F.col("genero") == presets.FEMALE, 1)).alias("nf"),
                           F.count("*").alias("n")).collect()[0]
        self.base = (totals.nf + 1.0) / (totals.n + 2.0)

    def predict(self, names: DataFrame) -> DataFrame:
        """``names(first_name)`` -> ``p_female`` for each row."""
        out = names
        for level, n in self.LEVELS:
            key = F.col("first_name") if n is None else F.substring(F.col("first_name"), -n, n)
            t = self.tables[level].select(F.col("k").alias(f"__k_{level}"), F.col("nf").alias(f"__f_{level}"),
                                          F.col("nm").alias(f"__m_{level}"))
            out = out.join(t, key == F.col(f"__k_{level}"), "left").drop(f"__k_{level}")
        p = F.lit(self.base)
        for level, _ in reversed(self.LEVELS):
            nf = F.coalesce(F.col(f"__f_{level}"), F.lit(0))
            nm = F.coalesce(F.col(f"__m_{level}"), F.lit(0))
            p = (nf + self.PRIOR_WEIGHT * p) / (nf + nm + self.PRIOR_WEIGHT)
        drop = [f"__{x}_{level}" for level, _ in self.LEVELS for x in ("f", "m")]
        return out.withColumn("p_female", p).drop(*drop)


def _labelled(clientes: DataFrame) -> DataFrame:
    return clientes.where(F.col("nome").isNotNull() & F.col("genero").isin(presets.MALE, presets.FEMALE)).select(
        "id", model_first_name(F.col("nome")).alias("first_name"), "genero")


def _held_out(df: DataFrame):
    return F.sha2(F.col("id"), 256).startswith("f")


def _label_of(p):
    return F.when(p >= 0.5, F.lit(presets.FEMALE)).otherwise(F.lit(presets.MALE))


def gender_from_name_model(clientes: DataFrame) -> tuple[DataFrame, float]:
    """Predicted gender per first name of records without one, and held-out accuracy."""
    labelled = _labelled(clientes)
    train = labelled.where(~_held_out(labelled))
    model = GenderModel(train)
    test = model.predict(labelled.where(_held_out(labelled)))
    acc = test.agg(F.avg((_label_of(F.col("p_female")) == F.col("genero")).cast("double"))).collect()[0][0]
    log.info("gender model held-out accuracy %.4f", acc if acc is not None else float("nan"))
    unknown = (clientes.where(F.col("genero").isNull() & F.col("nome").isNotNull())
               .select(model_first_name(F.col("nome")).alias("first_name")).distinct())
    scored = model.predict(unknown)
    return scored.select("first_name", _label_of(F.col("p_female")).alias("genero_previsto"),
                         F.greatest(F.col("p_female"), 1 - F.col("p_female")).alias("probability")), acc


# -------------------------------------------------------------- segments

FEATURES = ["x1", "x2", "x3"]


def rfm_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    values = reports.rfm_values(fact, as_of)
    raw = values.select("userid", F.log1p("frequency").alias("x1"),
                        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("x2"),
                        (F.col("recency_days") / 365.0).alias("x3"))
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).collect()[0]
    return raw.select("userid", *[((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(c)
                                  for c in FEATURES])


def _nearest(centroids: list[list[float]]):
    """Index of the nearest centroid (ties to the lower index), as one expression."""
    dists = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, cen)) for cen in centroids]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def customer_segments(fact: DataFrame, as_of: dt.date, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means on standardised RFM features, iterated until no buyer changes segment.

    A segment that loses all its members restarts at the buyer farthest from their own centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from vitrine.session import materialize
    feats = materialize(rfm_features(fact, as_of), "segment-features")
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=100, tol=0.0).fit(vec)
    centroids, before = [list(map(float, c)) for c in model.clusterCenters()], None
    while True:
        cen = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centroids])
        centre = F.element_at(cen, F.col("segment") + 1)
        assigned = feats.withColumn("segment", _nearest(centroids)).select(
            "userid", "segment", *FEATURES, *[F.element_at(centre, i + 1).alias(f"c{i + 1}") for i in range(len(FEATURES))])
        away = sum((F.col(c) - F.col(f"c{i + 1}")) ** 2 for i, c in enumerate(FEATURES))
        means = {r["segment"]: r for r in assigned.groupBy("segment").agg(
            *[F.avg(c).alias(c) for c in FEATURES], F.max(away).alias("away"),
            F.sum(F.xxhash64("userid").cast("decimal(38,0)")).alias("members"),
            F.max_by(F.array(*FEATURES), F.struct(away, F.col("userid"))).alias("farthest")).collect()}
        members = {segment: r["members"] for segment, r in means.items()}
        if members == before:
            return assigned.select("userid", F.col("segment").cast("int").alias("segment"), "c1", "c2", "c3")
        spare = sorted((r for r in means.values() if r["away"] > 0), key=lambda r: r["away"])
        moved = []
        for j, old in enumerate(centroids):
            if j in means:
                moved.append([means[j][c] for c in FEATURES])
            else:
                moved.append(list(spare.pop()["farthest"]) if spare else old)
        centroids, before = moved, members


# ----------------------------------------------------------------- churn

CHURN_HORIZON = dt.timedelta(days=180)


def _churn_features(fact: DataFrame, cutoff: dt.datetime) -> DataFrame:
    past = fact.where(F.col("data") < timestamp_literal(cutoff))
    days = F.datediff(F.lit(cutoff.date()), F.to_date("data"))
    return past.groupBy("userid").agg(
        F.min(days).cast("double").alias("recency"),
        F.max(days).cast("double").alias("tenure"),
        F.log1p(F.count("*")).alias("log_freq"),
        F.log1p(F.greatest(F.coalesce(F.sum("valor").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.count(F.when(days < 90, 1))).alias("f90"),
        F.log1p(F.count(F.when(days < 180, 1))).alias("f180"),
        F.log1p(F.count(F.when(days < 365, 1))).alias("f365"))


def _churn_label(fact: DataFrame, cutoff: dt.datetime) -> DataFrame:
    future = fact.where((F.col("data") >= timestamp_literal(cutoff)) & (F.col("data") < timestamp_literal(cutoff + CHURN_HORIZON)))
    return future.select("userid").distinct().withColumn("__bought", F.lit(1))


CHURN_FEATURES = ["recency", "tenure", "log_freq", "log_spend", "f90", "f180", "f365"]


def churn_propensity(fact: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, float]:
    """Logistic regression trained one horizon earlier, applied at ``as_of``; returns scores and AUC."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from vitrine.session import materialize
    # Training, scoring and the evaluation each read the purchases, and the buyers of a date more than once.
    fact = materialize(fact.select("userid", "data", "valor"), "churn-purchases")

    def labelled(cutoff):
        feats = _churn_features(fact, cutoff)
        return materialize(feats.join(_churn_label(fact, cutoff), "userid", "left").withColumn(
            "label", F.when(F.col("__bought").isNull(), 1.0).otherwise(0.0)).drop("__bought"), "churn-buyers")

    assemble = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw")
    train = assemble.transform(labelled(as_of - CHURN_HORIZON))
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assemble.transform(labelled(as_of))))
    scored = scored.withColumn("churn_probability", F.element_at(_prob1(F.col("probability")), 1))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    log.info("churn model area under ROC %.4f", auc)
    return scored.select("userid", "churn_probability"), auc


def _prob1(col):
    from pyspark.ml.functions import vector_to_array
    return F.array(F.element_at(vector_to_array(col), 2))


# ------------------------------------------------------- recommendations

def brand_interactions(canonical_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (userid, brand) pairs with the latest capture time."""
    from vitrine.operators.rekey import rekey
    rows = rekey(canonical_rows, registry).where(F.col("marca").isNotNull())
    return rows.groupBy("userid", "marca").agg(F.max("registrado_em").alias("ts"))


def split_last_interaction(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hold out each multi-brand user's latest pair (ties by brand); the rest train."""
    w = Window.partitionBy("userid")
    ranked = pairs.withColumn("__n", F.count("*").over(w)).withColumn(
        "__r", F.row_number().over(w.orderBy(F.col("ts").desc(), F.col("marca").asc())))
    held = ranked.where((F.col("__n") >= 2) & (F.col("__r") == 1)).select("userid", "marca")
    train = ranked.where(~((F.col("__n") >= 2) & (F.col("__r") == 1))).select("userid", "marca")
    return train, held


# Users and brands scored against each other by one task; more of either only make more tasks.
BLOCK_USERS, BLOCK_BRANDS = 10_000, 20_000


def _best_of_block(users, brands, k: int):
    """The ``k`` best unseen brands of one brand block for every user of one user block."""
    import numpy as np
    import pandas as pd

    found = {"u": [], "i": [], "score": []}
    if len(users) and len(brands):
        brands = brands.sort_values("i")
        ids, priors = brands["i"].to_numpy(), brands["prior"].to_numpy()
        factors = np.stack(brands["features"].to_numpy()).astype("float64")
        for start in range(0, len(users), 256):
            part = users.iloc[start:start + 256]
            scores = np.stack(part["features"].to_numpy()).astype("float64") @ factors.T + priors
            for row, held in enumerate(part["held"]):
                if held is not None:
                    scores[row, np.searchsorted(ids, held)] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, best, axis=1)
            rows, places = np.nonzero(np.isfinite(values))
            found["u"].append(part["u"].to_numpy()[rows])
            found["i"].append(ids[best[rows, places]])
            found["score"].append(values[rows, places])
    return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in found.items()}).astype(
        {"u": "int32", "i": "int32", "score": "float64"})


def recommend_brands(train: DataFrame, k: int = 5, popularity_weight: float = 1.0, rank: int = 16,
                     seed: int = 11) -> DataFrame:
    """Top-k brands per user not yet held, by implicit-ALS affinity plus a popularity prior.

    Every brand is scored for every user, one block of users against one block of brands at a time; the best of
    all blocks are then ranked, so the top-k is exact for the combined score.  Users and brands have unique numbers.
    """
    from pyspark.ml.recommendation import ALS
    from vitrine.operators.ranking import global_position
    from vitrine.session import materialize, share_package_with_workers
    share_package_with_workers(train.sparkSession)
    users = global_position(train.select("userid").distinct(), [("userid", True)]).select(
        "userid", F.col("position").cast("int").alias("u"))
    items = global_position(train.groupBy("marca").agg(F.count("*").alias("n")), [("marca", True)]).select(
        "marca", "n", F.col("position").cast("int").alias("i"))
    data = materialize(train.join(users, "userid").join(items, "marca").select("u", "i", F.lit(1.0).alias("r")), "brand-ratings")
    n_users, n_items, total = data.agg(F.max("u"), F.max("i"), F.count("*")).first()
    if not total:
        return train.sparkSession.createDataFrame([], "userid string, rank int, marca string, score double")
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank, alpha=10.0,
                regParam=0.05, seed=seed, coldStartStrategy="drop").fit(data)

    user_block, brand_block = F.floor(F.col("u") / BLOCK_USERS), F.floor(F.col("i") / BLOCK_BRANDS)
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<bigint>"))
    held = data.groupBy("u", brand_block.alias("bb")).agg(F.collect_list("i").alias("held"))
    left = (model.userFactors.select(F.col("id").alias("u"), "features", every(n_items // BLOCK_BRANDS).alias("bb"))
            .join(held, ["u", "bb"], "left").withColumn("ub", user_block))
    prior = F.lit(popularity_weight) * F.log(F.col("n") / F.lit(float(total)))
    right = (model.itemFactors.withColumnRenamed("id", "i").join(items, "i")
             .select("i", "features", prior.alias("prior"), brand_block.alias("bb"), every(n_users // BLOCK_USERS).alias("ub")))
    best = left.groupBy("ub", "bb").cogroup(right.groupBy("ub", "bb")).applyInPandas(
        lambda a, b: _best_of_block(a, b, k), "u int, i int, score double")
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.col("score").desc(), "i"))
    return (best.withColumn("rank", place).where(F.col("rank") <= k).join(users, "u").join(items, "i")
            .select("userid", "rank", "marca", "score"))


def popularity_recommendations(train: DataFrame, k: int = 5) -> DataFrame:
    """The most popular brands each user does not hold yet (the baseline).

    A user who holds n brands finds k others among the k + n most popular, so only those are looked at.
    """
    from vitrine.operators.ranking import global_position
    popular = global_position(train.groupBy("marca").agg(F.count("*").alias("n")), [("n", False), ("marca", True)]).select(
        "marca", "position")
    held = train.join(popular, "marca").select("userid", "position")
    wanted = train.groupBy("userid").agg(F.count("*").alias("n")).select(
        "userid", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + k)).alias("position"))
    place = F.row_number().over(Window.partitionBy("userid").orderBy("position"))
    return (wanted.join(held, ["userid", "position"], "left_anti").join(popular, "position")
            .withColumn("rank", place).where(F.col("rank") <= k).select("userid", "rank", "marca"))


def hit_rate(recs: DataFrame, held: DataFrame) -> float:
    hits = held.join(recs.select("userid", "marca"), ["userid", "marca"], "left_semi").count()
    total = held.count()
    return hits / total if total else float("nan")


# --------------------------------------------------------------- forecast

def venue_sales_forecast(fact: DataFrame, horizon_days: int = 90, weeks: int = 8,
                         last: dt.date | None = None) -> DataFrame:
    """Daily spend per venue for the next ``horizon_days``: mean of the same weekday over the last weeks.

    Days without sales count as zero.  The forecast starts the day after the
    latest purchase of the history, or after ``last``; without purchases there is none.
    """
    daily = (fact.where(F.col("empreendimento").isNotNull())
             .groupBy("empreendimento", F.to_date("data").alias("day"))
             .agg(F.coalesce(F.sum("valor"), F.lit(0)).cast("double").alias("spend")))
    last = last or daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("empreendimento", "day", F.col("spend").alias("forecast_spend"))
    start = last - dt.timedelta(days=7 * weeks - 1)
    recent = daily.where(F.col("day") >= F.lit(start))
    venues = daily.select("empreendimento").distinct()
    per_dow = recent.groupBy("empreendimento", F.dayofweek("day").alias("dow")).agg(
        (F.sum("spend") / F.lit(float(weeks))).alias("forecast_spend"))
    days = venues.select("empreendimento", F.explode(F.sequence(
        F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon_days)))).alias("day"))
    out = days.withColumn("dow", F.dayofweek("day")).join(per_dow, ["empreendimento", "dow"], "left")
    return out.select("empreendimento", "day", F.coalesce("forecast_spend", F.lit(0.0)).alias("forecast_spend"))


def forecast_accuracy(fact: DataFrame, first_day: dt.date, days: int = 90, weeks: int = 52) -> tuple[DataFrame, DataFrame]:
    """Actual and forecast spend per venue on the ``days`` from ``first_day`` on, forecast from earlier purchases only.

    Also returns one row with the root mean square error of the forecast (``forecast_error``) and of the venue's
    mean daily spend over the year before (``baseline_error``).
    """
    sales = fact.where(F.col("empreendimento").isNotNull()).withColumn("day", F.to_date("data"))
    history = sales.where(F.col("day") < F.lit(first_day))
    forecast = venue_sales_forecast(history, days, weeks, first_day - dt.timedelta(days=1))
    actual = (sales.where(F.col("day").between(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
              .groupBy("empreendimento", "day").agg(F.sum("valor").alias("actual")))
    scored = forecast.join(actual, ["empreendimento", "day"], "left").select(
        "empreendimento", "day", F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual"),
        F.col("forecast_spend").alias("forecast"))
    usual = (history.where(F.col("day") >= F.lit(first_day - dt.timedelta(days=365)))
             .groupBy("empreendimento").agg((F.sum("valor").cast("double") / 365).alias("usual")))
    error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("actual").cast("double"), F.lit(2))))
    errors = scored.join(usual, "empreendimento", "left").agg(
        error(F.col("forecast")).alias("forecast_error"),
        error(F.coalesce("usual", F.lit(0.0))).alias("baseline_error"))
    return scored, errors
