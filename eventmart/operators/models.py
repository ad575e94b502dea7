"""Models over user activity: action-mix segments and purchase propensity (Spark ML).

Feature tables have one row per user (or per user and week) and one column per action type; the
action types come from the action dimension, a small bounded list, so the pivot's width is known.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.runtime import reliable_checkpoint


def action_types(dim_actions: DataFrame) -> list[str]:
    """The distinct action types of the dimension, sorted (one feature each)."""
    rows = dim_actions.filter(F.col("action_type").isNotNull()).select("action_type").distinct().collect()
    return sorted(r[0] for r in rows)


def _feature(i: int) -> str:
    return f"f{i}"


def action_mix(valid: DataFrame, actions: list[str], min_events: int = 5) -> DataFrame:
    """Per user with at least ``min_events`` valid facts: the share of each action type."""
    # Pivot on each action's position: names such as "Click" and "click" must stay apart, and
    # column names are compared without case.
    index = F.create_map(*[x for i, a in enumerate(actions) for x in (F.lit(a), F.lit(i))])
    keyed = valid.withColumn("_a", F.element_at(index, F.col("action_type")))
    counts = keyed.groupBy("user_id").pivot("_a", list(range(len(actions)))).agg(F.count(F.lit(1))).na.fill(0)
    total = sum((F.col(f"`{i}`") for i in range(len(actions))), F.lit(0))
    mix = counts.select(
        "user_id", total.alias("_n"), *[F.col(f"`{i}`").alias(_feature(i)) for i in range(len(actions))]
    ).filter(F.col("_n") >= min_events)
    return mix.select("user_id", *[(F.col(_feature(i)) / F.col("_n")).alias(_feature(i)) for i in range(len(actions))])


def _sq_distance(d: int, centre: list[float]) -> Column:
    return sum(((F.col(_feature(i)) - F.lit(float(c))) ** 2 for i, c in enumerate(centre)), F.lit(0.0))


def _nearest(d: int, centres: list[list[float]]) -> Column:
    dist = [_sq_distance(d, c) for c in centres]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    seg = F.lit(None).cast("int")
    for j in reversed(range(len(dist))):
        seg = F.when(dist[j] == best, F.lit(j)).otherwise(seg)
    return seg


def kmeans_segments(mix: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Assign each user a segment 0..k-1 by k-means with squared Euclidean distance.

    Spark ML's k-means gives the starting centres; Lloyd rounds then continue until no user changes
    segment, so every user ends nearest to the mean of its own segment.  An emptied segment is
    re-seeded with the user farthest from its centre.  Each round is one distributed pass; only the
    ``k`` centres (k x d numbers) come to the driver.
    """
    d = len([c for c in mix.columns if c.startswith("f")])
    features = [_feature(i) for i in range(d)]
    mix = reliable_checkpoint(mix)
    n = mix.count()
    k = min(k, n)
    if k == 0:
        return mix.select("user_id", F.lit(None).cast("int").alias("segment"))
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(mix)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=40, initMode="k-means||").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = reliable_checkpoint(mix.withColumn("segment", _nearest(d, centres)))
    for _ in range(max_rounds):
        stats = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in features]).collect()
        means = {r["segment"]: [float(r[f]) for f in features] for r in stats}
        new_centres = []
        for j in range(k):
            if j in means:
                new_centres.append(means[j])
            else:
                far = assigned.agg(F.max_by(F.array(*features), F.least(*[_sq_distance(d, c) for c in centres], F.lit(float("inf"))))).first()[0]
                new_centres.append([float(x) for x in far])
        moved = assigned.withColumn("_new", _nearest(d, new_centres))
        moved = reliable_checkpoint(moved)
        changes = moved.filter(F.col("_new") != F.col("segment")).count()
        assigned = moved.drop("segment").withColumnRenamed("_new", "segment")
        centres = new_centres
        if changes == 0 and len(means) == k:
            break
    else:
        raise RuntimeError(f"segments still change after {max_rounds} rounds")
    return assigned.select("user_id", F.col("segment").cast("int"))


# -- purchase propensity -----------------------------------------------------------------------------


def weekly_features(valid: DataFrame, actions: list[str], cutoffs: list[date]) -> DataFrame:
    """One row per (user, weekly cutoff) with activity before the cutoff and whether the user
    purchased in the week from it.

    Cutoffs are Mondays.  Features: events per action type in the 7 and 28 days before the cutoff,
    active days in the last 28 and days since the last event.  ``label`` is 1.0 when a ``purchase``
    falls in [cutoff, cutoff + 7 days).  Each event is expanded only to the (at most five) cutoffs it
    can affect: the four Mondays after it and the Monday on or before it.
    """
    spark = valid.sparkSession
    cut = spark.createDataFrame([(c,) for c in cutoffs], "cutoff date")
    ev = valid.select("user_id", "action_type", "event_date")
    after_first = F.next_day("event_date", "Mon")
    candidates = F.array(
        *[F.date_add(after_first, 7 * i) for i in range(4)],
        F.date_sub("event_date", F.pmod(F.dayofweek("event_date") + 5, F.lit(7)).cast("int")),
    )
    rows = ev.withColumn("cutoff", F.explode(F.array_distinct(candidates)))
    # One row per weekly cutoff (a few dozen a year): a bounded broadcast.
    rows = rows.join(F.broadcast(cut), "cutoff", "left_semi")
    lag = F.datediff("cutoff", "event_date")
    before7 = (lag >= 1) & (lag <= 7)
    before28 = (lag >= 1) & (lag <= 28)
    in_horizon = (lag <= 0) & (lag > -7)
    aggs = []
    for i, a in enumerate(actions):
        aggs.append(F.count_if(before7 & (F.col("action_type") == a)).alias(f"w7_{i}"))
        aggs.append(F.count_if(before28 & (F.col("action_type") == a)).alias(f"w28_{i}"))
    aggs += [
        F.count_distinct(F.when(before28, F.col("event_date"))).alias("active_days_28"),
        F.min(F.when(before28, lag)).alias("days_since_last"),
        F.max(F.when(in_horizon & (F.col("action_type") == "purchase"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("label"),
        F.count_if(before28).alias("_history"),
    ]
    out = rows.groupBy("user_id", "cutoff").agg(*aggs).filter(F.col("_history") > 0)
    return out.withColumn("days_since_last", F.coalesce("days_since_last", F.lit(29))).drop("_history")


def feature_columns(actions: list[str]) -> list[str]:
    cols = []
    for i in range(len(actions)):
        cols += [f"w7_{i}", f"w28_{i}"]
    return cols + ["active_days_28", "days_since_last"]


def train_propensity(train: DataFrame, actions: list[str]):
    """Logistic regression on the weekly features; returns the fitted pipeline."""
    assembler = VectorAssembler(inputCols=feature_columns(actions), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "user_id", "cutoff", "label",
        vector_to_array(F.col("probability")).getItem(1).alias("score"),
    )


def weekly_cutoffs(first: date, last: date) -> list[date]:
    """Mondays from the first full week after ``first`` up to ``last``."""
    start = first + timedelta(days=(7 - first.weekday()) % 7 or 7)
    out = []
    while start <= last:
        out.append(start)
        start += timedelta(days=7)
    return out
