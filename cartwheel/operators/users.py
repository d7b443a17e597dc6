"""User, cohort and session-depth reports.

Users are entity-sized, so every global ordering over them (deciles,
quintiles) runs through the parallel ranking helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money, money_avg, money_sum, pct
from cartwheel.operators.ranking import with_ntile
from cartwheel.operators.rollups import rollup_sql


def user_segments(users: DataFrame) -> DataFrame:
    """Users per behavioural segment with share, mean events, sessions and revenue, and total revenue."""
    seg = users.groupBy("activity_segment").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("total_events").alias("avg_events_per_user"),
        F.avg("total_sessions").alias("avg_sessions_per_user"),
        money_avg("total_revenue").alias("avg_revenue_per_user"),
        money_sum("total_revenue").alias("total_revenue_from_segment"))
    # one row per segment: four at most
    return seg.withColumn("_all", F.sum("n_users").over(Window.partitionBy())).select(
        "activity_segment", "n_users", pct("n_users", "_all").alias("pct_of_users"),
        "avg_events_per_user", "avg_sessions_per_user", "avg_revenue_per_user", "total_revenue_from_segment"
    ).orderBy(F.col("total_revenue_from_segment").desc())


def repeat_purchase_summary(users: DataFrame) -> DataFrame:
    """Purchasers split into one-time and repeat buyers: counts, shares, revenue and revenue shares."""
    buyers = users.where(F.col("is_purchaser"))
    split = buyers.groupBy("is_repeat_purchaser").agg(
        F.count(F.lit(1)).alias("n_purchasers"),
        money_sum("total_revenue").alias("total_revenue"),
        F.avg("total_purchases").alias("avg_purchase_events"))
    total = buyers.agg(F.count(F.lit(1)).alias("_n"), F.sum(money("total_revenue")).cast("double").alias("_rev"))
    return split.crossJoin(F.broadcast(total)).select(
        "is_repeat_purchaser", "n_purchasers", pct("n_purchasers", "_n").alias("pct_of_purchasers"),
        "total_revenue", pct("total_revenue", "_rev").alias("pct_of_purchaser_revenue"), "avg_purchase_events")


def _week(c: str = "event_date"):
    return F.trunc(F.col(c), "week")


def new_vs_returning_weekly(fact: DataFrame) -> DataFrame:
    """Active users per Monday week, split into users in their first week and returning users.

    Each user's active weeks are gathered into one small array (bounded by the
    number of weeks in the data), so the first week needs no join.
    """
    per_user = fact.groupBy("user_id").agg(F.collect_set(_week()).alias("weeks"))
    weeks = per_user.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week_start"))
    return weeks.groupBy("week_start").agg(
        F.count_if(F.col("week_start") == F.col("first_week")).alias("new_users"),
        F.count_if(F.col("week_start") > F.col("first_week")).alias("returning_users")
    ).orderBy("week_start")


def engagement_deciles(users: DataFrame) -> DataFrame:
    """Users cut into ten equal groups by event count, with event range, purchase share and revenue."""
    tiled = with_ntile(users.select("user_id", "total_events", "is_purchaser", "total_revenue"), 10,
                       [F.col("total_events").asc(), F.col("user_id").asc()], "engagement_decile")
    return tiled.groupBy("engagement_decile").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.min("total_events").alias("min_events"),
        F.max("total_events").alias("max_events"),
        F.avg("total_events").alias("avg_events"),
        pct(F.count_if("is_purchaser"), F.count(F.lit(1))).alias("pct_purchasers"),
        money_sum("total_revenue").alias("revenue"))


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Per purchaser: recency, frequency and monetary values and their NTILE(5) scores (5 is best)."""
    purchases = fact.where(F.col("event_type") == "purchase")
    per_user = purchases.groupBy("user_id").agg(
        F.max("event_date").alias("last_purchase_date"),
        F.count_distinct("event_date").alias("frequency"),
        money_sum("price").alias("monetary"))
    end = fact.agg(F.max("event_date").alias("_end"))
    rfm = per_user.crossJoin(F.broadcast(end)).select(
        "user_id", F.datediff("_end", "last_purchase_date").alias("recency_days"), "frequency", "monetary")
    rfm = with_ntile(rfm, 5, [F.col("recency_days").desc(), F.col("user_id").asc()], "recency_score")
    rfm = with_ntile(rfm, 5, [F.col("frequency").asc(), F.col("user_id").asc()], "frequency_score")
    return with_ntile(rfm, 5, [F.col("monetary").asc(), F.col("user_id").asc()], "monetary_score")


def rfm_segments(fact: DataFrame, top_n: int | None = 30) -> DataFrame:
    """Purchasers summarised per (recency, frequency, monetary) score triple, top triples by total score."""
    scores = rfm_scores(fact)
    triples = scores.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.count(F.lit(1)).alias("n_users"), money_avg("monetary").alias("avg_monetary_value"))
    out = triples.select(
        "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int").alias("rfm_total"),
        "n_users", "avg_monetary_value"
    ).orderBy(F.col("rfm_total").desc(), F.col("recency_score").desc(), F.col("frequency_score").desc(),
              F.col("monetary_score").desc())
    return out.limit(top_n) if top_n is not None else out


def weekly_purchase_cohorts(fact: DataFrame, max_weeks: int = 8) -> DataFrame:
    """Weekly acquisition cohorts and the share of each purchasing in each of the next weeks."""
    cohorts = fact.groupBy("user_id").agg(F.trunc(F.min("event_date"), "week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    bought = fact.where(F.col("event_type") == "purchase").select("user_id", _week().alias("week")).distinct()
    offsets = bought.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_since_cohort"))
    cells = (offsets.where((F.col("weeks_since_cohort") >= 0) & (F.col("weeks_since_cohort") <= max_weeks))
             .groupBy("cohort_week", "weeks_since_cohort").agg(F.count(F.lit(1)).alias("purchasing_users")))
    # one row per cohort week: bounded by the number of weeks the data spans
    return cells.join(F.broadcast(sizes), "cohort_week").select(
        "cohort_week", "weeks_since_cohort", "cohort_users", "purchasing_users",
        pct("purchasing_users", "cohort_users").alias("pct_of_cohort_purchasing"))


# Session depth buckets: label and the largest distinct-viewed-product count in it (None: no limit).
DEPTH_BUCKETS = [("1 product", 1), ("2-3 products", 3), ("4-6 products", 6), ("7-10 products", 10),
                 ("11+ products", None)]


def session_depth_conversion(pairs: DataFrame) -> DataFrame:
    """Sessions bucketed by distinct viewed products, with the share that bought a viewed product."""
    per_session = pairs.where(F.col("viewed")).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("_viewed"), F.max(F.col("purchased").cast("int")).alias("_bought"))
    label, order = None, None
    for i, (name, upper) in enumerate(DEPTH_BUCKETS, start=1):
        cond = F.col("_viewed") <= upper if upper is not None else F.lit(True)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return per_session.groupBy(label.alias("session_depth_bucket"), order.cast("int").alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        pct(F.sum("_bought"), F.count(F.lit(1))).alias("purchase_rate_pct")).orderBy("bucket_order")


# ---------------------------------------------------------------------------
# DuckDB statements of the user reports.
# ---------------------------------------------------------------------------

USER_SEGMENTS_SQL = rollup_sql("""
SELECT activity_segment, count(*) AS n_users, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM agg_user_metrics)
         AS pct_of_users,
       avg(total_events) AS avg_events_per_user, avg(total_sessions) AS avg_sessions_per_user,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) / count(total_revenue) AS avg_revenue_per_user,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS total_revenue_from_segment
FROM agg_user_metrics GROUP BY activity_segment""")

REPEAT_PURCHASE_SUMMARY_SQL = rollup_sql("""
SELECT is_repeat_purchaser, count(*) AS n_purchasers,
       100.0::DOUBLE * count(*) / t.n AS pct_of_purchasers,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS total_revenue,
       100.0::DOUBLE * CAST(SUM(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) / NULLIF(t.rev, 0)
         AS pct_of_purchaser_revenue,
       avg(total_purchases) AS avg_purchase_events
FROM agg_user_metrics CROSS JOIN (SELECT count(*) AS n,
     CAST(SUM(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS rev FROM agg_user_metrics WHERE is_purchaser) t
WHERE is_purchaser GROUP BY is_repeat_purchaser, t.n, t.rev""")

NEW_VS_RETURNING_WEEKLY_SQL = rollup_sql("""
SELECT week_start, count(*) FILTER (WHERE week_start = first_week) AS new_users,
       count(*) FILTER (WHERE week_start > first_week) AS returning_users
FROM (SELECT user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS first_week
      FROM (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM fact_events))
GROUP BY week_start""")

ENGAGEMENT_DECILES_SQL = rollup_sql("""
SELECT engagement_decile, count(*) AS n_users, min(total_events) AS min_events, max(total_events) AS max_events,
       avg(total_events) AS avg_events, 100.0::DOUBLE * count(*) FILTER (WHERE is_purchaser) / count(*) AS pct_purchasers,
       CAST(COALESCE(SUM(CAST(total_revenue AS DECIMAL(38,4))), 0) AS DOUBLE) AS revenue
FROM (SELECT *, CAST(ntile(10) OVER (ORDER BY total_events, user_id) AS INTEGER) AS engagement_decile
      FROM agg_user_metrics)
GROUP BY engagement_decile""")

RFM_SEGMENTS_SQL = rollup_sql("""
SELECT recency_score, frequency_score, monetary_score,
       CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_total, count(*) AS n_users,
       CAST(SUM(CAST(monetary AS DECIMAL(38,4))) AS DOUBLE) / count(monetary) AS avg_monetary_value
FROM (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS recency_score,
             CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS frequency_score,
             CAST(ntile(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS monetary_score
      FROM (SELECT user_id, date_diff('day', max(event_date), (SELECT max(event_date) FROM fact_events)) AS recency_days,
                   count(DISTINCT event_date) AS frequency,
                   CAST(COALESCE(SUM(CAST(price AS DECIMAL(38,4))), 0) AS DOUBLE) AS monetary
            FROM fact_events WHERE event_type = 'purchase' GROUP BY user_id))
GROUP BY recency_score, frequency_score, monetary_score
ORDER BY rfm_total DESC, recency_score DESC, frequency_score DESC, monetary_score DESC LIMIT 30""")

WEEKLY_PURCHASE_COHORTS_SQL = rollup_sql("""
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, p.week) / 7 AS INTEGER) AS weeks_since_cohort,
       s.cohort_users, count(*) AS purchasing_users, 100.0::DOUBLE * count(*) / s.cohort_users AS pct_of_cohort_purchasing
FROM (SELECT user_id, CAST(date_trunc('week', min(event_date)) AS DATE) AS cohort_week FROM fact_events GROUP BY user_id) c
JOIN (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM fact_events
      WHERE event_type = 'purchase') p USING (user_id)
JOIN (SELECT cohort_week, count(*) AS cohort_users FROM (SELECT user_id,
        CAST(date_trunc('week', min(event_date)) AS DATE) AS cohort_week FROM fact_events GROUP BY user_id)
      GROUP BY cohort_week) s USING (cohort_week)
WHERE date_diff('day', c.cohort_week, p.week) BETWEEN 0 AND 56
GROUP BY 1, 2, 3""")

SESSION_DEPTH_CONVERSION_SQL = rollup_sql("""
SELECT CASE WHEN n <= 1 THEN '1 product' WHEN n <= 3 THEN '2-3 products' WHEN n <= 6 THEN '4-6 products'
            WHEN n <= 10 THEN '7-10 products' ELSE '11+ products' END AS session_depth_bucket,
       CAST(CASE WHEN n <= 1 THEN 1 WHEN n <= 3 THEN 2 WHEN n <= 6 THEN 3 WHEN n <= 10 THEN 4 ELSE 5 END AS INTEGER)
         AS bucket_order,
       count(*) AS n_sessions, 100.0::DOUBLE * count(*) FILTER (WHERE bought) / count(*) AS purchase_rate_pct
FROM (SELECT user_session, count(*) AS n, bool_or(purchased) AS bought FROM session_product_funnel
      WHERE viewed GROUP BY user_session)
GROUP BY 1, 2""")
