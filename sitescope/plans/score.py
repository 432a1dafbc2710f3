"""One profile row per candidate site, and an opportunity score that ranks the sites.

The profile joins per-site summaries (each already one row per site) to the
study areas. The score normalises each feature across the sites with min-max
scaling, averages four dimensions under configurable weights and ranks the
sites. Minima and maxima come from one scalar subquery, and ranks from a running
count over the distinct rounded scores (at most 1,000,001 values in 0..100 with
four decimals), so no step sorts all sites in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.plans import demographics as D
from sitescope.plans import fleet as FL
from sitescope.plans import market as M
from sitescope.plans.directory import sector_pairs
from sitescope.session import cut_lineage
from sitescope.sources.tables import Inputs

DIMENSIONS = ("competition", "related", "socioeconomic", "fleet")
EQUAL_WEIGHTS = {d: 0.25 for d in DIMENSIONS}
# Named weight sets for the sensitivity report: equal weights, then each dimension alone.
WEIGHT_SETS: dict[str, dict[str, float]] = {
    "equal": EQUAL_WEIGHTS,
    **{d: {e: (1.0 if e == d else 0.0) for e in DIMENSIONS} for d in DIMENSIONS},
}

PROFILE_COLUMNS = [
    "area_id", "label", "latitude", "longitude", "radius", "competitors", "open_competitors", "open_per_km2",
    "mean_rating", "weighted_rating", "nearest_m", "open_workshops", "workshops_per_km2", "population",
    "density", "income_total", "per_person", "vehicles", "vehicles_per_km2", "mean_age", "old_share",
]


def area_profile_of(t: Inputs, biz: DataFrame | None = None) -> DataFrame:
    """The profile of every study area; ``biz`` holds its clean businesses if the caller has them.

    Businesses, census and fleet are each aggregated to one row per site and joined once.
    """
    areas = t.study_areas
    pairs = cut_lineage(sector_pairs(t.sectors, areas))
    stats = [M.business_stats(biz if biz is not None else M.businesses(t.response_pages, t.searches), M.site_centres(areas)),
             D.pair_stats(pairs), FL.weighted_fleet(t.fleet, t.sectors, areas, pairs)]
    out = areas.select("area_id", "label", "latitude", "longitude", "radius")
    for s in stats:
        out = out.join(s, "area_id", "left")
    return out.select(
        "area_id", "label", "latitude", "longitude", "radius", *M.competition_columns(), *M.workshop_columns(),
        *D.population_columns(), *D.density_columns(), *D.income_columns(), *FL.fleet_size_columns(), *FL.vehicle_age_columns(),
    ).select(*PROFILE_COLUMNS)


def area_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competition, workshops, demographics and fleet in one row per candidate site."""
    return area_profile_of(Inputs(spark, base_dir))


SCALED_FEATURES = ("open_per_km2", "workshops_per_km2", "density", "per_person", "vehicles_per_km2", "mean_age")


def _ranges(features: Sequence[str] = SCALED_FEATURES) -> Column:
    """An aggregate holding ``lo_<c>`` and ``hi_<c>`` of every feature across the sites."""
    return F.struct(*[agg(F.col(c).cast("double")).alias(f"{name}_{c}")
                      for c in features for name, agg in (("lo", F.min), ("hi", F.max))])


def _scaled(ranges: Column, c: str) -> Column:
    """Min-max scaling of column ``c`` across sites: 0.5 when all equal, NULL stays NULL."""
    x = F.col(c).cast("double")
    lo, hi = ranges[f"lo_{c}"], ranges[f"hi_{c}"]
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
        (x - lo) / (hi - lo))


def _mean_present(*cols: Column) -> Column:
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.when(n > 0, total / n)


def dimension_columns(r: Column) -> list[Column]:
    """The four score dimensions of a site, each in 0..1 or NULL, given the ranges ``r`` of the features."""
    return [
        (F.lit(1.0) - _scaled(r, "open_per_km2")).alias("competition"),
        _scaled(r, "workshops_per_km2").alias("related"),
        _mean_present(_scaled(r, "density"), _scaled(r, "per_person")).alias("socioeconomic"),
        _mean_present(_scaled(r, "vehicles_per_km2"), _scaled(r, "mean_age")).alias("fleet"),
    ]


def dimensions(profile: DataFrame) -> DataFrame:
    """The four score dimensions of every site, scaled across all sites."""
    return profile.select("area_id", *dimension_columns(profile.select(_ranges()).scalar()))


def weighted_score(weights: Mapping[str, Column | float]) -> tuple[Column, Column]:
    """(score, dims_used): 100 × Σ w·v / Σ w over present dimensions with w > 0, 4 decimals."""
    num, den, used = F.lit(0.0), F.lit(0.0), F.lit(0)
    for d in DIMENSIONS:
        w = weights[d] if isinstance(weights[d], Column) else F.lit(float(weights[d]))
        take = F.col(d).isNotNull() & (w > 0)
        num = num + F.when(take, w * F.col(d)).otherwise(0.0)
        den = den + F.when(take, w).otherwise(0.0)
        used = used + F.when(take, 1).otherwise(0)
    score = F.when(den > 0, F.round(F.lit(100.0) * num / den, 4))
    return score, used


def rank_desc(df: DataFrame, score: str = "score", group: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` = 1 + number of rows in the same group with a higher score (NULL score: NULL).

    Counts are taken per distinct score and summed in descending order, so the
    window holds distinct scores, not rows.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(*group, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*group, score, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return df.join(ranks, [*group, score], "left")


def opportunity_ranking_of(profile: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS) -> DataFrame:
    dims = dimensions(profile)
    score, used = weighted_score(weights)
    scored = dims.select("area_id", *DIMENSIONS, used.cast("int").alias("dims_used"), score.alias("score"))
    return rank_desc(scored).select("area_id", *DIMENSIONS, "dims_used", "score", "rank")


def opportunity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0-100 opportunity score and rank for every candidate site."""
    profile = cut_lineage(area_profile_of(Inputs(spark, base_dir)))
    return opportunity_ranking_of(profile)


def metro_ranking_of(profile: DataFrame, metros: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS) -> DataFrame:
    """Scores and ranks among the sites of the same metro; sites without one have neither.

    ``metros`` names the metro of each area_id. Each metro's ranges are aggregated
    to one row before they meet its sites.
    """
    sites = profile.join(metros.dropDuplicates(["area_id"]), "area_id", "left")
    groups = sites.where("metro_id is not null").groupBy("metro_id").agg(_ranges().alias("_r"), F.count(F.lit(1)).alias("metro_sites"))
    scaled = sites.join(groups, "metro_id", "left").select("area_id", "metro_id", "metro_sites", *dimension_columns(F.col("_r")))
    known = F.col("metro_id").isNotNull()
    # Written before they are weighted: each dimension is a large expression that the score names many times.
    scaled = cut_lineage(scaled.withColumns({d: F.when(known, F.col(d)) for d in DIMENSIONS}))
    score, used = weighted_score(weights)
    scored = scaled.withColumns({"dims_used": used.cast("int"), "score": score})
    return rank_desc(scored, group=["metro_id"]).select("area_id", "metro_id", "metro_sites", *DIMENSIONS, "dims_used", "score", "rank")


def metro_opportunity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate site scored and ranked against the other sites of its own metro."""
    t = Inputs(spark, base_dir)
    return metro_ranking_of(cut_lineage(area_profile_of(t)), t.area_metros)


def opportunity_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best candidate sites by opportunity score (ties by area_id)."""
    t = Inputs(spark, base_dir)
    ranked = opportunity_ranking_of(cut_lineage(area_profile_of(t)))
    top = (ranked.where(F.col("score").isNotNull()).orderBy(F.desc("score"), "area_id").limit(k)
           .join(t.study_areas.select("area_id", "label"), "area_id", "left"))
    w = Window.orderBy(F.desc("score"), "area_id")
    return top.select(F.row_number().over(w).alias("row_no"), "area_id", "label", "score", "rank")


def score_weight_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and ranks of every site under each named weight set."""
    profile = cut_lineage(area_profile_of(Inputs(spark, base_dir)))
    dims = dimensions(profile)
    sets = F.array(*[
        F.struct(F.lit(name).alias("weights"), *[F.lit(float(ws[d])).alias(f"w_{d}") for d in DIMENSIONS])
        for name, ws in WEIGHT_SETS.items()
    ])
    per_set = dims.withColumn("_ws", F.explode(sets))
    score, _ = weighted_score({d: F.col(f"_ws.w_{d}") for d in DIMENSIONS})
    scored = per_set.select(F.col("_ws.weights").alias("weights"), "area_id", score.alias("score"))
    return rank_desc(scored, group=["weights"]).select("weights", "area_id", "score", "rank")


def market_gap_areas(spark: SparkSession, base_dir: str, min_population: int = 10000) -> DataFrame:
    """Sites with at least ``min_population`` residents and no open competitor."""
    t = Inputs(spark, base_dir)
    sites, pop = M.site_centres(t.study_areas), D.population_total_of(t.sectors, t.study_areas)
    stats = M.business_stats(M.businesses(t.response_pages, t.searches), sites)
    market = sites.join(stats, "area_id", "left").select(
        "area_id", F.coalesce("open_competitors", F.lit(0)).alias("open_competitors"), *M.workshop_columns())
    return (pop.join(market, "area_id")
            .where((F.col("population") >= min_population) & (F.col("open_competitors") == 0))
            .select("area_id", "population", "open_workshops"))


# DuckDB statements of the profile and the scores, composed from the
# statements of the per-site summaries.
AREA_PROFILE_SQL = f"""
SELECT a.area_id, a.label, a.latitude, a.longitude, a.radius,
       c.competitors, c.open_competitors, c.open_per_km2, c.mean_rating, c.weighted_rating, c.nearest_m,
       w.open_workshops, w.workshops_per_km2, p.population, d.density, i.income_total, i.per_person,
       f.vehicles, f.vehicles_per_km2, v.mean_age, v.old_share
FROM study_areas a
LEFT JOIN ({M.COMPETITION_SUMMARY_SQL}) c USING (area_id)
LEFT JOIN ({M.WORKSHOP_SUMMARY_SQL}) w USING (area_id)
LEFT JOIN ({D.POPULATION_TOTAL_SQL}) p USING (area_id)
LEFT JOIN ({D.POPULATION_DENSITY_SQL}) d USING (area_id)
LEFT JOIN ({D.INCOME_INDICATORS_SQL}) i USING (area_id)
LEFT JOIN ({FL.FLEET_SIZE_SQL}) f USING (area_id)
LEFT JOIN ({FL.VEHICLE_AGE_SQL}) v USING (area_id)
"""


def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN p.{c} IS NULL THEN NULL WHEN r.hi_{c} = r.lo_{c} THEN 0.5 "
            f"ELSE (p.{c} - r.lo_{c}) / (r.hi_{c} - r.lo_{c}) END AS n_{c}")


def _mean_present_sql(a: str, b: str) -> str:
    return (f"CASE WHEN n_{a} IS NULL AND n_{b} IS NULL THEN NULL ELSE (coalesce(n_{a}, 0) + coalesce(n_{b}, 0)) "
            f"/ (CAST(n_{a} IS NOT NULL AS INTEGER) + CAST(n_{b} IS NOT NULL AS INTEGER)) END")


_DIMENSIONS_SQL = f"""
prof AS ({AREA_PROFILE_SQL}),
r AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in SCALED_FEATURES)} FROM prof),
n AS (SELECT p.area_id, {', '.join(_scaled_sql(c) for c in SCALED_FEATURES)} FROM prof p CROSS JOIN r),
dims AS (SELECT area_id, 1 - n_open_per_km2 AS competition, n_workshops_per_km2 AS related,
                {_mean_present_sql('density', 'per_person')} AS socioeconomic,
                {_mean_present_sql('vehicles_per_km2', 'mean_age')} AS fleet FROM n)"""


def _weighted_sql(w: dict[str, str]) -> tuple[str, str]:
    """(score, dims used) of DuckDB expressions for weights given as SQL expressions."""
    take = {d: f"({d} IS NOT NULL AND {w[d]} > 0)" for d in DIMENSIONS}
    num = " + ".join(f"CASE WHEN {take[d]} THEN {w[d]} * {d} ELSE 0 END" for d in DIMENSIONS)
    den = " + ".join(f"CASE WHEN {take[d]} THEN {w[d]} ELSE 0 END" for d in DIMENSIONS)
    used = " + ".join(f"CAST({take[d]} AS INTEGER)" for d in DIMENSIONS)
    return f"CASE WHEN ({den}) > 0 THEN round(100.0 * ({num}) / ({den}), 4) END", used


_EQUAL_SCORE_SQL, _EQUAL_USED_SQL = _weighted_sql({d: "0.25" for d in DIMENSIONS})

OPPORTUNITY_RANKING_SQL = f"""
WITH {_DIMENSIONS_SQL},
s AS (SELECT *, CAST({_EQUAL_USED_SQL} AS INTEGER) AS dims_used, {_EQUAL_SCORE_SQL} AS score FROM dims)
SELECT area_id, competition, related, socioeconomic, fleet, dims_used, score,
       CASE WHEN score IS NOT NULL THEN CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) END AS rank
FROM s
"""

OPPORTUNITY_TOPK_SQL = f"""
WITH ranked AS ({OPPORTUNITY_RANKING_SQL}),
t AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, area_id) AS INTEGER) AS row_no, k.area_id, a.label,
             k.score, k.rank
      FROM ranked k JOIN study_areas a USING (area_id) WHERE k.score IS NOT NULL)
SELECT * FROM t WHERE row_no <= 10
"""

_SET_SCORE_SQL, _ = _weighted_sql({d: f"ws.w_{d}" for d in DIMENSIONS})

SCORE_WEIGHT_SENSITIVITY_SQL = f"""
WITH {_DIMENSIONS_SQL},
ws(weights, w_competition, w_related, w_socioeconomic, w_fleet) AS (VALUES
  ('equal', 0.25, 0.25, 0.25, 0.25), ('competition', 1.0, 0.0, 0.0, 0.0), ('related', 0.0, 1.0, 0.0, 0.0),
  ('socioeconomic', 0.0, 0.0, 1.0, 0.0), ('fleet', 0.0, 0.0, 0.0, 1.0)),
s AS (SELECT ws.weights, dims.area_id, {_SET_SCORE_SQL} AS score FROM dims CROSS JOIN ws)
SELECT weights, area_id, score,
       CASE WHEN score IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY weights ORDER BY score DESC NULLS LAST) AS INTEGER) END AS rank
FROM s
"""

MARKET_GAP_AREAS_SQL = f"""
SELECT p.area_id, p.population, w.open_workshops
FROM ({D.POPULATION_TOTAL_SQL}) p JOIN ({M.COMPETITION_SUMMARY_SQL}) c USING (area_id)
JOIN ({M.WORKSHOP_SUMMARY_SQL}) w USING (area_id)
WHERE p.population >= 10000 AND c.open_competitors = 0
"""
