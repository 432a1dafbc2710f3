"""Learned estimates with Spark ML: workshop tagging from names and closure risk.

Training and scoring run as Spark ML pipelines (tokenising, hashing features,
logistic regression), so both scale with the directory. Hold-out places are
chosen by a hash of place_id, so the split never depends on row order or
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.text import fold
from sitescope.operators.radius_join import circles_around
from sitescope.plans.directory import current_places, search_matches, valid_sites
from sitescope.sources.tables import Inputs

HOLDOUT_BUCKETS = 5


def held_out(place_id: str | Column = "place_id") -> Column:
    """True for the fifth of places whose id hashes to bucket 0."""
    col = F.col(place_id) if isinstance(place_id, str) else place_id
    return F.pmod(F.xxhash64(col), F.lit(HOLDOUT_BUCKETS)) == 0


def workshop_labels(places: DataFrame) -> DataFrame:
    """Current named places with label 1/0 from their types (NULL when types are NULL or empty)."""
    cur = current_places(places).where(F.col("name").isNotNull())
    has_types = F.col("types").isNotNull() & (F.size("types") > 0)
    label = F.when(has_types, F.array_contains("types", "car_repair").cast("double"))
    return cur.select("place_id", fold(F.col("name")).alias("text"), F.col("name").alias("raw"),
                      label.alias("label"))


def name_pipeline() -> Pipeline:
    """Hashed words and word pairs of the folded name, plus the words as written
    (case and accents kept, since spelling conventions differ between kinds of
    business), into a logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=False),
        RegexTokenizer(inputCol="raw", outputCol="raw_words", pattern=r"\s+", toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="f_words", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="f_pairs", numFeatures=1 << 14),
        HashingTF(inputCol="raw_words", outputCol="f_raw", numFeatures=1 << 14),
        VectorAssembler(inputCols=["f_words", "f_pairs", "f_raw"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
    ])


def workshop_name_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each named place is a car-repair workshop, learned from names alone."""
    data = workshop_labels(Inputs(spark, base_dir).places)
    train = data.where(F.col("label").isNotNull() & ~held_out())
    model = name_pipeline().fit(train)
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("place_id", p.alias("p_workshop"), (p >= 0.5).alias("is_workshop"))


def workshop_holdout_accuracy(spark: SparkSession, base_dir: str) -> float:
    """Share of held-out labelled places whose predicted tag agrees with their types."""
    data = workshop_labels(Inputs(spark, base_dir).places)
    pred = workshop_name_classifier(spark, base_dir)
    test = data.where(F.col("label").isNotNull() & held_out()).join(pred, "place_id")
    return test.select(F.avg((F.col("is_workshop").cast("double") == F.col("label")).cast("double"))).first()[0]


def local_competitor_density(competitors: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Competitors in each competitor's grid cell and its eight neighbours (itself excluded).

    Cell counts are aggregated first and spread to the neighbouring cells, so
    the feature never enumerates pairs of places.
    """
    cells = competitors.select(
        "place_id",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("cy"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cx"))
    counts = cells.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    spread = counts.select(F.explode(offsets).alias("o"), "cy", "cx", "n").select(
        (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx"), "n"
    ).groupBy("cy", "cx").agg(F.sum("n").alias("around"))
    return cells.join(spread, ["cy", "cx"]).select("place_id", (F.col("around") - 1).alias("local_competitors"))


def closure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each operating competitor inside a candidate site closes permanently.

    Trained on competitors whose status is known (operational or closed for
    good) from rating (with a flag when missing), log review count and local
    competitor density; scored for operational competitors inside at least one
    valid site, reported with their nearest site.
    """
    t = Inputs(spark, base_dir)
    comp = search_matches(current_places(t.places), t.searches, "competitors", "keyword").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    density = local_competitor_density(comp)
    mean_rating = comp.select(F.avg("rating")).scalar()
    feats = comp.join(density, "place_id").select(
        "place_id", "name", "rating", "user_ratings_total", "business_status", "latitude", "longitude",
        "local_competitors",
        F.coalesce(F.col("rating"), mean_rating).alias("f_rating"),
        F.col("rating").isNull().cast("double").alias("f_unrated"),
        F.log1p(F.coalesce(F.col("user_ratings_total"), F.lit(0)).cast("double")).alias("f_reviews"),
        F.log1p(F.col("local_competitors").cast("double")).alias("f_local"),
        (F.col("business_status") == "CLOSED_PERMANENTLY").cast("double").alias("label"),
    )
    known = feats.where(F.col("business_status").isin("OPERATIONAL", "CLOSED_PERMANENTLY"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["f_rating", "f_unrated", "f_reviews", "f_local"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
    ])
    model = pipe.fit(known)
    operating = feats.where(F.col("business_status") == "OPERATIONAL")
    nearest = circles_around(operating, valid_sites(t.study_areas), "place_id", "area_id").select("place_id", F.col("nearest").alias("area_id"))
    scored = model.transform(operating.join(nearest, "place_id"))
    return scored.select(
        "area_id", "place_id", "name", "rating", "user_ratings_total", "local_competitors",
        vector_to_array("probability")[1].alias("p_close"),
    )
