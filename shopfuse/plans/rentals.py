"""Room-rental adverts: typed features, district profiles and a rent model.

The cleaning job parses prices, dates, area, capacity and gender flags with
native expressions, drops adverts without a district, fills missing utility
prices with means taken over district-bearing adverts, and filters outliers.
Reports aggregate per district with partial aggregation; exact medians use
Spark's percentile aggregate, whose buffer grows with distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.functions import rentals as rf
from shopfuse.sources.feeds import read_table

AMENITIES = ["may_lanh", "wc_rieng", "cho_de_xe", "wifi", "tu_do", "khong_chung_chu", "tu_lanh",
             "may_giat", "bao_ve", "giuong_ngu", "nau_an", "tivi", "thu_cung", "tu_quan_ao",
             "cua_so", "may_nuoc_nong", "gac_lung"]
SCRAPED = ["loai_phong", "title", "mo_ta_them", "thong_tin_chu_phong", "ngay_dang", "luu_y",
           "gia_phong", "dien_tich", "dat_coc", "suc_chua", "trang_thai", "dia_chi", "dien", "nuoc",
           "phi_wifi", *AMENITIES]

# Outlier caps of the cleaning job (strict upper bounds); a null fails its cap.
CAPACITY_CAP = 20
RENT_CAP = 30_000_000
AREA_CAP = 200

AMENITY_YES = "Có"
AMENITY_NO = "Không"


def read_adverts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "room_adverts")


def parsed_adverts(adverts: DataFrame) -> DataFrame:
    """Every advert with its typed features (no rows dropped)."""
    return adverts.select(
        "advert_id", "loai_phong",
        rf.extract_district(F.col("dia_chi")).alias("district"),
        rf.rescale_rent(rf.parse_currency(F.col("gia_phong"))).alias("rent"),
        rf.repair_electric_price(rf.parse_currency(F.col("dien"))).alias("electricity"),
        rf.repair_water_price(rf.parse_currency(F.col("nuoc"))).alias("water"),
        rf.parse_area(F.col("dien_tich")).alias("area"),
        rf.parse_post_date(F.col("ngay_dang")).alias("post_date"),
        rf.accepts_male(F.col("suc_chua")).alias("male"),
        rf.accepts_female(F.col("suc_chua")).alias("female"),
        rf.parse_capacity(F.col("suc_chua")).alias("capacity"),
        *AMENITIES)


def caps() -> dict[str, Column]:
    return {
        "capacity_ok": F.coalesce(F.col("capacity") < CAPACITY_CAP, F.lit(False)),
        "rent_ok": F.coalesce(F.col("rent") < RENT_CAP, F.lit(False)),
        "area_ok": F.coalesce(F.col("area") < AREA_CAP, F.lit(False)),
    }


def all_caps() -> Column:
    c = caps()
    return c["capacity_ok"] & c["rent_ok"] & c["area_ok"]


def districted(spark: SparkSession, base: str) -> DataFrame:
    return parsed_adverts(read_adverts(spark, base)).filter(F.col("district").isNotNull())


def plausible(spark: SparkSession, base: str) -> DataFrame:
    """District-bearing adverts passing all caps with positive rent and area."""
    return districted(spark, base).filter(all_caps() & (F.col("rent") > 0) & (F.col("area") > 0))


def rental_prices(spark: SparkSession, base: str) -> DataFrame:
    """Rent, utilities, area and post date of every advert as typed values."""
    return parsed_adverts(read_adverts(spark, base)).select(
        "advert_id", "rent", "electricity", "water", "area", "post_date")


def rental_districts(spark: SparkSession, base: str) -> DataFrame:
    """Adverts per district; adverts without a recognisable district are left out."""
    return districted(spark, base).groupBy("district").agg(F.count(F.lit(1)).alias("adverts"))


def rental_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Gender flags and numeric capacity of every advert."""
    return parsed_adverts(read_adverts(spark, base)).select("advert_id", "male", "female", "capacity")


def utility_means(adverts: DataFrame) -> DataFrame:
    """One row: mean water price above 25,000 and mean electricity price below 10,000."""
    return adverts.agg(
        F.avg(F.when(F.col("water") > 25_000, F.col("water"))).alias("water_mean"),
        F.avg(F.when(F.col("electricity") < 10_000, F.col("electricity"))).alias("electricity_mean"))


def rental_utility_means(spark: SparkSession, base: str) -> DataFrame:
    return utility_means(districted(spark, base))


def rental_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many district-bearing adverts pass each outlier cap, and all of them."""
    c = caps()
    return districted(spark, base).agg(
        F.count(F.lit(1)).alias("adverts"),
        *[F.count_if(v).alias(k) for k, v in c.items()],
        F.count_if(all_caps()).alias("all_ok"))


def rental_district_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per district among plausible adverts: count, median rent, median rent per m²."""
    return plausible(spark, base).groupBy("district").agg(
        F.count(F.lit(1)).alias("adverts"),
        F.percentile(F.col("rent"), F.lit(0.5)).alias("median_rent"),
        F.percentile(F.col("rent") / F.col("area"), F.lit(0.5)).alias("median_rent_per_m2"))


def approx_rent_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rent quartiles per district among plausible adverts."""
    q = F.percentile_approx("rent", [0.25, 0.5, 0.75], accuracy)
    return (plausible(spark, base).groupBy("district")
            .agg(F.count(F.lit(1)).alias("adverts"), q.alias("q"))
            .select("district", "adverts", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def rental_amenity_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of adverts offering each amenity, per district."""
    long = districted(spark, base).select("district", *AMENITIES).unpivot(
        ids=["district"], values=AMENITIES, variableColumnName="amenity", valueColumnName="flag")
    flag = F.trim(F.col("flag"))
    return (long.groupBy("district", "amenity").agg(
        F.count_if(flag.isin(AMENITY_YES, AMENITY_NO)).alias("known"),
        F.count_if(flag == AMENITY_YES).alias("yes"))
        .select("district", "amenity", "known", "yes",
                F.when(F.col("known") > 0, F.col("yes") / F.col("known")).alias("share")))


def rental_reposts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of adverts equal in every scraped column (null equal to null)."""
    return (read_adverts(spark, base).groupBy(*SCRAPED).agg(
        F.min("advert_id").alias("first_advert_id"), F.count(F.lit(1)).alias("copies"),
        F.max("advert_id").alias("last_advert_id"))
        .filter(F.col("copies") >= 2)
        .select("first_advert_id", "copies", "last_advert_id"))


def rental_post_volume(spark: SparkSession, base: str) -> DataFrame:
    """Adverts per month of the post date and room type."""
    parsed = parsed_adverts(read_adverts(spark, base))
    return parsed.groupBy(F.trunc("post_date", "month").alias("month"), "loai_phong").agg(
        F.count(F.lit(1)).alias("adverts"))


def clean_rentals(spark: SparkSession, base: str) -> DataFrame:
    """The rental cleaning job: typed, repaired, imputed and outlier-filtered adverts.

    Utility means are taken after dropping adverts without a district and
    before the outlier filter; gender flags are read from the raw capacity
    text before it is replaced by the number.
    """
    with_district = districted(spark, base)
    means = utility_means(with_district)
    # ``means`` is a single row: a broadcast of fixed size.
    filled = with_district.crossJoin(F.broadcast(means)).select(
        "advert_id", "loai_phong", "post_date", "rent", "area", "capacity",
        F.coalesce("electricity", "electricity_mean").alias("electricity"),
        F.coalesce("water", "water_mean").alias("water"),
        *AMENITIES, "district", "male", "female")
    return filled.filter(all_caps())


# ---------------------------------------------------------------- rent model

MODEL_NUMERIC = ["area", "capacity", "electricity", "water", "male", "female"]
MODEL_CATEGORICAL = ["district", "loai_phong"]


def labelled_adverts(spark: SparkSession, base: str) -> DataFrame:
    """District-bearing adverts passing all caps with a positive rent, with model features."""
    rows = districted(spark, base).filter(all_caps() & (F.col("rent") > 0))
    return rows.select("advert_id", "rent", *MODEL_NUMERIC, *MODEL_CATEGORICAL,
                       *[(F.trim(F.col(a)) == AMENITY_YES).cast("double").alias(a) for a in AMENITIES])


def train_rent_model(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees on log rent from area, capacity, utilities, district, room type, amenities."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    numeric = MODEL_NUMERIC + AMENITIES
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in MODEL_CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + [f"{c}_i" for c in MODEL_CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    # Trees need a bin for each value of a category, one for unseen values included.
    most = max(train.agg(*[F.count_distinct(c) for c in MODEL_CATEGORICAL]).first())
    gbt = GBTRegressor(featuresCol="features", labelCol="log_rent", maxDepth=5, maxIter=60, stepSize=0.1,
                       maxBins=max(64, most + 2), seed=seed)
    prepared = train.withColumn("log_rent", F.log("rent")).select(
        "log_rent", *[F.col(c).cast("double").alias(c) for c in numeric], *MODEL_CATEGORICAL)
    return Pipeline(stages=[imputer, *indexers, assembler, gbt]).fit(prepared)


def save_rent_model(model, path: str) -> None:
    """Store the fitted pipeline with its feature list."""
    import json
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    features = {"numeric": MODEL_NUMERIC + AMENITIES, "categorical": MODEL_CATEGORICAL, "label": "log(rent)"}
    spark.createDataFrame([(json.dumps(features),)], "features string").write.text(f"{path}/features")


def rent_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Train on adverts with advert_id % 5 <> 0 and predict monthly rent for the rest."""
    from shopfuse.session import scratch_path
    rows = labelled_adverts(spark, base)
    train = rows.filter(F.col("advert_id") % 5 != 0)
    held = rows.filter(F.col("advert_id") % 5 == 0)
    model = train_rent_model(train)
    save_rent_model(model, model_path or scratch_path(spark, "rent-model"))
    numeric = MODEL_NUMERIC + AMENITIES
    scored = model.transform(held.select("advert_id", "rent", *[F.col(c).cast("double").alias(c) for c in numeric],
                                         *MODEL_CATEGORICAL))
    return scored.select("advert_id", F.col("rent").alias("actual_rent"),
                         F.exp("prediction").alias("predicted_rent"))


# The same result as one SQL statement (DuckDB dialect) for reports that SQL states directly; tests
# compare the jobs above with it over the same tables.
RENTAL_DISTRICTS_SQL = """
WITH pieces AS (
  SELECT string_split(dia_chi, ', ') AS p FROM room_adverts WHERE dia_chi IS NOT NULL
), picked AS (
  SELECT CASE WHEN len(p) = 1 THEN p[1] ELSE p[len(p) - 1] END AS piece FROM pieces
)
SELECT piece AS district, count(*) AS adverts
FROM picked
WHERE contains(piece, 'Quận') OR contains(piece, 'Huyện')
GROUP BY piece
"""

RENTAL_REPOSTS_SQL = """
SELECT min(advert_id) AS first_advert_id, count(*) AS copies, max(advert_id) AS last_advert_id
FROM room_adverts
GROUP BY loai_phong, title, mo_ta_them, thong_tin_chu_phong, ngay_dang, luu_y, gia_phong,
         dien_tich, dat_coc, suc_chua, trang_thai, dia_chi, dien, nuoc, phi_wifi, may_lanh,
         wc_rieng, cho_de_xe, wifi, tu_do, khong_chung_chu, tu_lanh, may_giat, bao_ve,
         giuong_ngu, nau_an, tivi, thu_cung, tu_quan_ao, cua_so, may_nuoc_nong, gac_lung
HAVING count(*) >= 2
"""
