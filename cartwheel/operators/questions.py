"""Routing analyst questions to intents, and answering them from the reports.

Questions are a table: each row is trimmed, lower-cased and tested against an
ordered list of regular expressions (unanchored searches); the first intent
that matches wins. Answers are computed once per intent - one small row each
- and attached to the questions with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import catalog, funnel, insights, products

# Intents in priority order with their trigger patterns (searched in the trimmed, lower-cased question).
INTENT_PATTERNS = [
    ("funnel_dropoff", [r"drop[\s-]?off", r"funnel", r"where.*(lose|losing).*users"]),
    ("cart_abandonment", [r"cart abandon", r"abandon.*cart", r"never (purchase|convert)"]),
    ("high_traffic_low_conversion", [r"high traffic.*(low|poor) conversion", r"traffic but (poor|weak|low)",
                                     r"underperform", r"traffic.*no sale"]),
    ("products_to_investigate", [r"which products.*investigate", r"products.*(look at|review|check)",
                                 r"cart.*rarely purchased", r"added to cart.*(not|never) purchased"]),
    ("wow_change", [r"why did conversion (fall|drop|decline)", r"what changed",
                    r"compared (with|to) (the )?(previous|last) week", r"week[\s-]?over[\s-]?week"]),
    ("price_conversion", [r"\bprice\b", r"price band", r"cheaper", r"expensive"]),
    ("brand_performance", [r"\bbrands?\b"]),
    ("category_performance", [r"\bcategory\b", r"categories"]),
    ("unsupported", [r"demographic", r"\bage\b", r"gender", r"location", r"country", r"device", r"marketing",
                     r"channel", r"discount", r"quantity", r"shipping", r"ad spend"]),
]

# Regex flags: Unicode classes and word boundaries, and only \n ends a line.
_FLAGS = "(?Ud)"
# Leading and trailing white space, including the information separators Python also strips.
_EDGE_SPACE = _FLAGS + r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def normalized_question(question: str | Column) -> Column:
    """The question trimmed of white space and lower-cased; NULL becomes empty text."""
    q = F.col(question) if isinstance(question, str) else question
    return F.lower(F.regexp_replace(F.coalesce(q, F.lit("")), F.lit(_EDGE_SPACE), F.lit("")))


def intent_of(q: Column) -> Column:
    """The first matching intent of a normalized question."""
    expr = F.when(q == "", F.lit("empty"))
    for intent, patterns in INTENT_PATTERNS:
        pattern = _FLAGS + "|".join(f"(?:{p})" for p in patterns)
        expr = expr.when(q.rlike(pattern), F.lit(intent))
    return expr.otherwise(F.lit("no_match"))


def route_questions(questions: DataFrame) -> DataFrame:
    """One row per question id with its intent (a narrow projection, no shuffle)."""
    return questions.select("question_id", intent_of(normalized_question("question")).alias("intent"))


# Fixed answers: intent, headline, caveat.
FIXED_ANSWERS = [
    ("empty", "Please type a question about the funnel, products, categories, brands or prices.",
     "No question was given."),
    ("unsupported", "That needs data the event log does not hold, such as demographics, devices, channels, "
                    "discounts, quantities or shipping.", "Only views, carts and purchases are recorded."),
    ("no_match", "No report fits this question. There are reports on where sessions end, on carts, on busy products that "
                 "sell little, and on weeks, prices, brands and categories.", "The question matched no known topic."),
]


# What an answer says when its report has no rows or lacks a figure: intent, headline, caveat.
NO_DATA_ANSWERS = [
    ("funnel_dropoff", "No funnel stage can be compared yet.", "There are no valid sessions with views."),
    ("cart_abandonment", "Nothing has been put in a cart yet.", "Abandonment needs at least one carted product."),
    ("high_traffic_low_conversion", "No category has views to compare with revenue.", "Events without a category are left out."),
    ("products_to_investigate", "No product has enough viewing sessions to single out.", "Products with little traffic are not ranked."),
    ("wow_change", "There is only one week of events, so no change can be shown.", "A comparison needs the week before."),
    ("price_conversion", "No price band has viewed products to compare.", "Bands use each pair's first price."),
    ("brand_performance", "No brand has 500 views yet.", "Smaller brands are not ranked."),
    ("category_performance", "No category has 500 views yet.", "Smaller categories are not ranked."),
]


def _answer(df: DataFrame, intent: str, headline: Column, caveat: str, source: str, *needs: Column) -> DataFrame:
    """One answer row; none if a figure that the headline needs is missing."""
    for figure in needs:
        df = df.where(figure.isNotNull())
    return df.select(F.lit(intent).alias("intent"), headline.alias("headline"), F.lit(caveat).alias("caveat"),
                     F.lit(source).alias("answered_by"))


def answers(tables) -> DataFrame:
    """One answer row per intent, drawn from its report, or saying what data that report lacks."""
    spark = tables.fact.sparkSession
    c = F.col
    worst = funnel.worst_funnel_stage(tables.sessions)
    parts = [_answer(worst, "funnel_dropoff", F.format_string(
        "Most sessions are lost before %s: %.1f%% stop there.", c("stage"), c("drop_off_pct")),
        "Valid sessions only; event order is ignored.", "worst_funnel_stage", c("stage"), c("drop_off_pct"))]
    kpis = funnel.overview_kpis(tables.fact, tables.sessions, tables.pairs)
    top_ab = funnel.abandonment_by_category(tables.pairs, top_n=5).limit(1)
    worst_category = F.coalesce(F.format_string(" Highest in %s, at %.1f%%.", c("category"), c("abandonment_pct")), F.lit(""))
    parts.append(_answer(kpis.join(top_ab, F.lit(True), "left"), "cart_abandonment", F.concat(
        F.format_string("Abandoned carts: %.1f%% of carted products.", c("cart_abandonment_pct")),
        F.when(c("category").isNotNull() & c("abandonment_pct").isNotNull(), worst_category).otherwise("")),
        "A purchase before the cart counts as abandoned.", "cart_abandonment", c("cart_abandonment_pct")))
    gap = catalog.traffic_revenue_gap(tables.categories, top_n=5).limit(1)
    parts.append(_answer(gap, "high_traffic_low_conversion", F.format_string(
        "%s draws %.1f%% of views but %.1f%% of revenue.", c("category_code"), c("views_share_pct"), c("revenue_share_pct")),
        "Shares are of categorised events only.", "traffic_revenue_gap", c("category_code"), c("views_share_pct"), c("revenue_share_pct")))
    flagged = (products.high_traffic_low_conversion(tables.products, top_n=10)
               .orderBy(c("viewing_sessions").desc(), "product_id").limit(10)
               .agg(F.count("*").alias("n"), F.first("product_id").alias("product_id"), F.first("viewing_sessions").alias("viewing_sessions")))
    parts.append(_answer(flagged, "products_to_investigate", F.format_string(
        "Products listed: %d. First: %d, with %d viewing sessions.", c("n"), c("product_id"), c("viewing_sessions")),
        "Only products with enough traffic are ranked.", "high_traffic_low_conversion", c("product_id")))
    week = insights.latest_week_change(tables.daily, tables.fact)
    parts.append(_answer(week, "wow_change", F.format_string(
        "Week of %s: revenue %+.1f%%, purchases per view %.2f%% after %.2f%%.", c("week_start").cast("string"),
        c("revenue_wow_change_pct"), c("purchase_rate_of_views_pct"), c("prev_purchase_rate_of_views_pct")),
        "The latest week may be partial.", "latest_week_change", c("revenue_wow_change_pct"), c("purchase_rate_of_views_pct"),
        c("prev_purchase_rate_of_views_pct")))
    ext = insights.price_band_extremes(tables.bands)
    best, worst_band = ext.where(c("extreme") == "best").alias("b"), ext.where(c("extreme") == "worst").alias("w")
    parts.append(_answer(best.join(worst_band, F.lit(True)), "price_conversion", F.format_string(
        "Best band: %s (%.2f%%). Worst band: %s (%.2f%%).", c("b.price_band"), c("b.overall_conversion_pct"),
        c("w.price_band"), c("w.overall_conversion_pct")), "Bands use each pair's first price.", "price_band_extremes",
        c("b.overall_conversion_pct"), c("w.overall_conversion_pct")))
    brand = catalog.brand_performance(tables.brands, min_views=500, top_n=30).limit(1)
    parts.append(_answer(brand, "brand_performance", F.format_string(
        "%s earns more than any other brand: %.2f.", c("brand"), c("revenue")), "Brands with at least 500 views.", "brand_performance",
        c("brand"), c("revenue")))
    cat = catalog.category_funnel(tables.categories, min_views=500).orderBy(c("revenue").desc(), c("category_code")).limit(1)
    parts.append(_answer(cat, "category_performance", F.format_string(
        "The category that earns most is %s, with %.2f.", c("category_code"), c("revenue")), "Categories with at least 500 views.",
        "category_funnel", c("category_code"), c("revenue")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    default = spark.createDataFrame(NO_DATA_ANSWERS + FIXED_ANSWERS, "of string, no_headline string, no_caveat string")
    return default.join(found, c("of") == c("intent"), "left").select(
        c("of").alias("intent"), F.coalesce("headline", "no_headline").alias("headline"),
        F.coalesce("caveat", "no_caveat").alias("caveat"), F.coalesce("answered_by", F.lit("fixed")).alias("answered_by"))


def answer_questions(questions: DataFrame, tables) -> DataFrame:
    """Each question with its intent, a headline from the matching report and a caveat.

    The answers table has one row per intent (eleven at most), so it is broadcast.
    """
    routed = questions.select("question_id", "question",
                              intent_of(normalized_question("question")).alias("intent"))
    return routed.join(F.broadcast(answers(tables)), "intent", "left").select(
        "question_id", "intent", "headline", "caveat", "answered_by")


# The figures behind the answers: intent and name of each fact.
EVIDENCE = [
    ("funnel_dropoff", "worst_stage"), ("cart_abandonment", "overall"), ("cart_abandonment", "worst_category"),
    ("high_traffic_low_conversion", "widest_gap"), ("high_traffic_low_conversion", "flagged_products"),
    ("products_to_investigate", "first_product"), ("wow_change", "revenue"), ("wow_change", "top_mover"),
    ("price_conversion", "best_band"), ("price_conversion", "worst_band"), ("brand_performance", "top_brand"),
    ("category_performance", "top_category"),
]


def _facts(report: DataFrame, *facts: tuple[str, str | None, str]) -> DataFrame:
    """Facts (name, subject column, value column) read from a report of one row."""
    return report.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("of_fact"), (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
                 F.col(value).cast("double").alias("value")) for name, subject, value in facts))))


def answer_evidence(tables) -> DataFrame:
    """The figures behind every intent's answer; ``has_data`` is false where the events are too few for one.

    Always one row per fact of ``EVIDENCE``. Subject and value are NULL if the report has no row.
    """
    flagged = products.high_traffic_low_conversion(tables.products, top_n=None).agg(
        F.count("*").alias("n"), F.min(F.struct((-F.col("viewing_sessions")).alias("busiest"), "product_id", "overall_conversion_rate")).alias("first"))
    bands = insights.price_band_extremes(tables.bands)
    parts = [
        _facts(funnel.worst_funnel_stage(tables.sessions), ("worst_stage", "stage", "drop_off_pct")),
        _facts(funnel.cart_abandonment(tables.pairs), ("overall", None, "abandonment_pct")),
        _facts(funnel.abandonment_by_category(tables.pairs, top_n=1), ("worst_category", "category", "abandonment_pct")),
        _facts(catalog.traffic_revenue_gap(tables.categories, top_n=1), ("widest_gap", "category_code", "gap_pct")),
        _facts(flagged, ("flagged_products", None, "n"), ("first_product", "first.product_id", "first.overall_conversion_rate")),
        _facts(insights.latest_week_change(tables.daily, tables.fact), ("revenue", "week_start", "revenue_wow_change_pct"),
               ("top_mover", "top_mover_category", "top_mover_change")),
        _facts(bands.where("extreme = 'best'"), ("best_band", "price_band", "overall_conversion_pct")),
        _facts(bands.where("extreme = 'worst'"), ("worst_band", "price_band", "overall_conversion_pct")),
        _facts(catalog.brand_performance(tables.brands, min_views=500, top_n=1), ("top_brand", "brand", "revenue")),
        _facts(catalog.top_categories_by(tables.categories, "revenue", n=1), ("top_category", "category_code", "revenue")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    facts = tables.fact.sparkSession.createDataFrame(EVIDENCE, "intent string, fact string")
    return facts.join(found, F.col("fact") == F.col("of_fact"), "left").select(
        "intent", "fact", "subject", "value", F.col("value").isNotNull().alias("has_data"))
