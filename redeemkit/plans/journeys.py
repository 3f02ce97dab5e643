"""Jobs about customers' ways through the shops, and about shops that share customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import session
from redeemkit.operators import journeys, matching, shops
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import log, offline_log, report


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offline purchase with the last coupon its customer had received from the shop by then."""
    return journeys.attribute_purchases(offline_log(spark, tables_dir))


def redemption_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount and day after receipt: the chance that a coupon is still unused."""
    return journeys.coupon_survival(offline_log(spark, tables_dir))


def visit_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's runs of shop visits without a pause of more than 15 days."""
    spells = journeys.visit_spells(offline_log(spark, tables_dir))
    return spells.select("User_id", "first_day", "last_day", "visit_days", "visits", "coupon_visits", "shops")


def shop_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of shops that share at least one in a hundred of their customers."""
    return shops.shop_affinity(shops.shop_customers(offline_log(spark, tables_dir)))


def shop_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten shops each customer has not visited, by the customers these share with visited ones."""
    customers = session.materialize(shops.shop_customers(offline_log(spark, tables_dir)), "shop-customers")
    return shops.recommend_shops(customers, shops.shop_affinity(customers))


def customer_reach(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct customers per shop and month, per shop, per month and in all, within a few percent.

    Writes one mergeable summary per shop and day; every number comes from these summaries.
    """
    path = (output_dir or session.output_dir(spark, "customer_reach")) + "/daily_reach"
    shops.daily_reach(offline_log(spark, tables_dir)).write.mode("overwrite").parquet(path)
    log.info("daily summaries written to %s", path)
    daily = spark.read.parquet(path).withColumn("month", F.date_format("day", "yyyy-MM"))
    return shops.reach(daily, "Merchant_id", "month")


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a shop's daily redemptions moved to another level."""
    return shops.demand_shifts(offline_log(spark, tables_dir))


def matched_coupon_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later visits of each customer won with a coupon, beside a similar customer of the shop won without one.

    Logs the mean difference in returns over all pairs, and how alike both sides are before and after matching.
    """
    customers = session.materialize(matching.shop_customers(offline_log(spark, tables_dir)), "customers")
    scored = session.materialize(matching.with_coupon_score(customers), "scored-customers")
    session.drop_written(customers)
    pairs = matching.match_customers(scored)
    effect = F.avg(F.col("won.returns") - F.col("plain.returns"))
    report("matched pairs, mean difference in returns", pairs.where("won is not null and plain is not null").agg(F.count("*"), effect))
    report("coupon less plain customers in standard deviations: input, before, after matching", matching.balance(scored, pairs))
    other = [F.col(f"plain.{c}").alias(f"matched_{name}") for c, name in (("User_id", "user"), ("score", "score"), ("returns", "returns"))]
    return pairs.where("won is not null").select("won.User_id", "won.Merchant_id", "won.score", "won.returns", *other)


# Reference SQL (DuckDB) restating the jobs over the tables as views. ----------

_DATED = f"SELECT *, {_q.valid_date('Date')} AS day, {_q.valid_date('Date_received')} AS got, {_q.coupon_present()} AS coupon FROM offline_records"

PURCHASE_ATTRIBUTION_SQL = f"""
WITH v AS ({_DATED}),
r AS (SELECT User_id, Merchant_id, got, min(Coupon_id) AS Coupon_id FROM v WHERE coupon AND got IS NOT NULL GROUP BY ALL)
SELECT p.User_id, p.Merchant_id, p.Date, CASE WHEN p.coupon THEN p.Coupon_id END,
       r.Coupon_id, strftime(r.got, '%Y%m%d'), date_diff('day', r.got, p.day)::INT
FROM (SELECT * FROM v WHERE day IS NOT NULL) p
ASOF LEFT JOIN r ON p.User_id = r.User_id AND p.Merchant_id = r.Merchant_id AND p.day >= r.got
"""

REDEMPTION_SURVIVAL_SQL = f"""
WITH v AS ({_DATED}),
e AS (SELECT greatest(max(got), max(day)) AS last FROM v),
c AS (
  SELECT Discount_rate, day IS NOT NULL AS used,
         date_diff('day', got, CASE WHEN {_q.date_present()} THEN day ELSE last END) AS days
  FROM v, e WHERE coupon AND got IS NOT NULL
), u AS (SELECT Discount_rate, days, COUNT(*) AS used FROM c WHERE used AND days >= 0 GROUP BY ALL),
r AS (
  SELECT Discount_rate, days, used,
         (SELECT COUNT(*) FROM c WHERE c.Discount_rate IS NOT DISTINCT FROM u.Discount_rate AND c.days >= u.days) AS at_risk
  FROM u
)
SELECT Discount_rate, days, at_risk, used,
       product((at_risk - used) / at_risk::DOUBLE) OVER (PARTITION BY Discount_rate ORDER BY days)
FROM r
"""

VISIT_SPELLS_SQL = f"""
WITH v AS (SELECT * FROM ({_DATED}) WHERE day IS NOT NULL),
g AS (SELECT *, lag(day) OVER (PARTITION BY User_id ORDER BY day) AS before FROM v),
s AS (SELECT *, COUNT_IF(before IS NULL OR day - before > 15) OVER (PARTITION BY User_id ORDER BY day) AS nth FROM g)
SELECT User_id, min(day), max(day), COUNT(DISTINCT day), COUNT(*), COUNT_IF(coupon), COUNT(DISTINCT Merchant_id)
FROM s GROUP BY User_id, nth
"""

SHOP_AFFINITY_SQL = f"""
WITH c AS (SELECT DISTINCT Merchant_id, User_id FROM ({_DATED}) WHERE day IS NOT NULL),
n AS (SELECT Merchant_id, COUNT(*) AS n FROM c GROUP BY ALL),
p AS (
  SELECT a.Merchant_id AS a, b.Merchant_id AS b, COUNT(*) AS shared
  FROM c a JOIN c b ON a.User_id = b.User_id AND a.Merchant_id < b.Merchant_id GROUP BY ALL
)
SELECT a, b, x.n, y.n, shared, shared / (x.n + y.n - shared)::DOUBLE AS similarity
FROM p JOIN n x ON x.Merchant_id = a JOIN n y ON y.Merchant_id = b WHERE 100 * shared >= x.n + y.n - shared
"""

SHOP_RECOMMENDATIONS_SQL = f"""
WITH f AS (SELECT a, b, similarity FROM ({SHOP_AFFINITY_SQL})),
w AS (SELECT * FROM f UNION ALL SELECT b, a, similarity FROM f),
v AS (SELECT DISTINCT Merchant_id, User_id FROM ({_DATED}) WHERE day IS NOT NULL),
s AS (SELECT User_id, w.b AS shop, round(SUM(similarity), 9) AS score FROM v JOIN w ON w.a = Merchant_id GROUP BY ALL),
r AS (
  SELECT User_id, row_number() OVER (PARTITION BY User_id ORDER BY score DESC, shop) AS rank, shop, score
  FROM s ANTI JOIN v ON v.User_id = s.User_id AND v.Merchant_id = s.shop WHERE score > 0
)
SELECT * FROM r WHERE rank <= 10
"""

#: Exact counts, which ``customer_reach`` comes close to.
EXACT_REACH_SQL = f"""
SELECT Merchant_id, strftime(day, '%Y-%m') AS month, COUNT(DISTINCT User_id)
FROM ({_DATED}) WHERE day IS NOT NULL GROUP BY CUBE (Merchant_id, month)
"""

#: The customers that ``matched_coupon_effect`` scores and matches, for distances that are plain numbers.
CUSTOMER_INPUTS_SQL = f"""
WITH v AS ({_DATED}),
f AS (SELECT User_id, Merchant_id, min(day) AS first FROM v WHERE day IS NOT NULL GROUP BY ALL)
SELECT f.User_id, f.Merchant_id,
       (SELECT bool_or(coupon) FROM v WHERE v.User_id = f.User_id AND v.Merchant_id = f.Merchant_id AND day = first),
       first - DATE '1970-01-01',
       (SELECT COUNT(DISTINCT day) FROM v WHERE v.User_id = f.User_id AND v.Merchant_id <> f.Merchant_id AND day < first),
       (SELECT COUNT(*) FROM v WHERE v.User_id = f.User_id AND v.Merchant_id <> f.Merchant_id AND coupon AND got < first),
       (SELECT COUNT(DISTINCT day) FROM v WHERE v.User_id = f.User_id AND v.Merchant_id = f.Merchant_id AND day > first)
FROM f
"""
