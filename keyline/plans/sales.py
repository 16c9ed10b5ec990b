"""What sells, who comes back and how buyers differ, read from purchase texts.

A purchase text names an item and a quantity, as in ``Oranges (3)``. Texts without both are
unreadable: they count in no report and ``run_item_sales`` writes them apart.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.instants import utc_date
from keyline.plans.purchases import PURCHASES, purchase_records
from keyline.plans.sqltext import distinct, utc, utf8
from keyline.session import StepTables
from keyline.sources.logs import decoded, distinct_records, read_log, read_table_log
from keyline.sources.sinks import write_table

# The first place where an item is followed by one space and a quantity of one to nine digits.
ITEM_AND_QUANTITY = r"(?s)^(.+?) \(([0-9]{1,9})\)"


def item_records(log: DataFrame) -> DataFrame:
    """Distinct purchases with ``item`` and ``units``; both are null where the text is unreadable."""
    recs = decoded(distinct_records(log.select("key", "value", "partition", "offset", "timestamp")))
    item = F.regexp_extract("value", ITEM_AND_QUANTITY, 1)
    units = F.regexp_extract("value", ITEM_AND_QUANTITY, 2)
    return recs.withColumns({"item": F.when(item != "", item), "units": F.when(units != "", units).cast("bigint")})


def sales_per_item(recs: DataFrame) -> DataFrame:
    """Purchases, units, buyers and returning buyers per item. Counts per buyer come first, so a popular item is spread."""
    per_buyer = recs.where(F.col("item").isNotNull()).groupBy("item", "key").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("units").alias("units"))
    return per_buyer.groupBy("item").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("units").alias("units"),
        F.count("key").alias("buyers"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("purchases") > 1), 1)).alias("returning_buyers"),
    )


def week_of(ts: Column) -> Column:
    """The Monday (UTC) of a timestamp's week."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def retention(purchases: DataFrame) -> DataFrame:
    """Buyers of each starting week that buy again in each later week, up to the last week of all."""
    weeks = purchases.groupBy("key").agg(F.collect_set(week_of(F.col("timestamp"))).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = visits.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyers"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = counts.select("cohort_week", later.alias("weeks_later"), "buyers")
    last = counts.agg(F.max(F.date_add("cohort_week", F.col("weeks_later") * 7))).scalar()
    until = F.floor(F.datediff(last, "cohort_week") / 7).cast("int")
    cohorts = counts.where("weeks_later = 0").select(
        "cohort_week", F.col("buyers").alias("size"), F.explode(F.sequence(F.lit(0), until)).alias("weeks_later"))
    buyers = F.coalesce("buyers", F.lit(0))
    return cohorts.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", buyers.alias("buyers"), (buyers / F.col("size")).alias("share"))


def segments(recs: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Buyers in at most ``k`` groups by k-means over recency, number of purchases and units.

    The three coordinates (the last two as logarithms) are scaled to mean 0 and deviation 1; one that
    is the same for all buyers is 0. Buyers are written once, as k-means reads them many times.
    """
    buyers = recs.where("item is not null and key is not null").groupBy("key").agg(
        F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("purchases"), F.sum("units").alias("units"))
    buyers = StepTables(recs.sparkSession, "buyer-segments").write(buyers, "buyers")
    latest = buyers.agg(F.max("last")).first()[0]
    days = (F.unix_micros(F.lit(latest)) - F.unix_micros("last")) / F.lit(86_400_000_000)
    buyers = buyers.select("key", days.alias("recency_days"), "purchases", "units")
    if latest is None:
        return buyers.withColumn("segment", F.lit(None).cast("int"))
    position = {"x": F.col("recency_days"), "y": F.log("purchases"), "z": F.log(F.col("units") + 1)}
    spread = buyers.agg(*[f(c).alias(f"{n}_{name}") for name, c in position.items()
                          for n, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()
    scaled = buyers.withColumns({
        name: (c - spread[f"mean_{name}"]) / spread[f"dev_{name}"] if spread[f"dev_{name}"] > 1e-9 else F.lit(0.0)
        for name, c in position.items()})
    points = VectorAssembler(inputCols=list(position), outputCol="position").transform(scaled)
    means = KMeans(k=k, seed=seed, initSteps=8, maxIter=200, tol=1e-6, featuresCol="position", predictionCol="segment")
    return means.fit(points).transform(points).select("key", "recency_days", "purchases", "units", "segment")


# ---------------------------------------------------------------- queries


def item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units, buyers and returning buyers of every item."""
    return sales_per_item(item_records(read_table_log(spark, tables_dir, PURCHASES)))


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each starting week come back in the weeks after."""
    return retention(purchase_records(read_table_log(spark, tables_dir, PURCHASES)))


def buyer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Buyers grouped by how recently, how often and how much they buy."""
    return segments(item_records(read_table_log(spark, tables_dir, PURCHASES)), k)


def run_item_sales(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: write the report to ``sales`` and unreadable purchases to ``unreadable``."""
    recs = item_records(read_log(spark, input_path))
    write_table(sales_per_item(recs), f"{output_path}/sales")
    write_table(recs.where(F.col("item").isNull()).drop("item", "units"), f"{output_path}/unreadable")


# ------------------------------------------------------ reference SQL (DuckDB)

_PURCHASES_SQL = f"""
WITH pur AS (
  SELECT {utc('timestamp')} AS timestamp, {utf8('key')} AS key, {utf8('value')} AS value
  FROM {distinct('purchase_log')} WHERE value IS NOT NULL)
"""

ITEM_SALES_SQL = _PURCHASES_SQL + f"""
, sold AS (
  SELECT key, regexp_extract(value, '{ITEM_AND_QUANTITY}', 1) AS item,
         regexp_extract(value, '{ITEM_AND_QUANTITY}', 2) AS units
  FROM pur WHERE regexp_matches(value, '{ITEM_AND_QUANTITY}')),
per_buyer AS (SELECT item, key, count(*) AS n, sum(units::BIGINT) AS units FROM sold GROUP BY item, key)
SELECT item, sum(n)::BIGINT AS purchases, sum(units)::BIGINT AS units, count(key)::BIGINT AS buyers,
       count(CASE WHEN key IS NOT NULL AND n > 1 THEN 1 END)::BIGINT AS returning_buyers
FROM per_buyer GROUP BY item"""

BUYER_RETENTION_SQL = _PURCHASES_SQL + """
, visits AS (SELECT DISTINCT key, date_trunc('week', timestamp)::DATE AS week FROM pur WHERE key IS NOT NULL),
first AS (SELECT key, min(week) AS cohort_week FROM visits GROUP BY key),
sizes AS (SELECT cohort_week, count(*) AS size FROM first GROUP BY cohort_week),
cells AS (
  SELECT cohort_week, size, unnest(range(0, (((SELECT max(week) FROM visits) - cohort_week) // 7) + 1)) AS weeks_later
  FROM sizes),
back AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS buyers
  FROM visits JOIN first USING (key) GROUP BY ALL)
SELECT cohort_week, weeks_later::INT AS weeks_later, coalesce(buyers, 0)::BIGINT AS buyers,
       coalesce(buyers, 0) / size::DOUBLE AS share
FROM cells LEFT JOIN back USING (cohort_week, weeks_later)"""
