"""Shopping sessions and visits: summaries, gap-based visits, funnels inside sessions and
time-ordered matching of carts, views and purchases.

Matching "the next purchase after a cart" or "the last view before a purchase"
is an as-of join. Instead of a range join (which pairs every cart with every
purchase of the same user and product) both sides are unioned and one ordered
window pass per (user, product) finds the neighbour, so the work stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.events import is_type, normalized_type, seconds_between, utc_day
from shopmart.operators.sequences import successor_pairs


def _with_session(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("user_session").isNotNull())


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per user_session: span, events by type, purchase value and products."""
    t = normalized_type()
    purchase = t == "purchase"
    return (
        _with_session(clean).groupBy("user_session")
        .agg(F.min("user_id").alias("user_id"),
             F.min("event_time").alias("first_time"),
             F.max("event_time").alias("last_time"),
             F.count(F.lit(1)).alias("events"),
             F.count_if(t == "view").alias("views"),
             F.count_if(t == "cart").alias("carts"),
             F.count_if(purchase).alias("purchases"),
             F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("purchase_value"),
             F.count_distinct("product_id").alias("products"))
        .select("user_session", "user_id", "first_time", "last_time",
                seconds_between(F.col("last_time"), F.col("first_time")).alias("duration_seconds"),
                "events", "views", "carts", "purchases", "purchase_value", "products")
    )


def sessionize_by_gap(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Rebuild visits per user: a gap of more than ``gap_minutes`` starts a new visit.

    Skew-proof in two levels. Time is cut into buckets of ``gap_minutes``;
    events of one user in one bucket lie within the gap of each other, so each
    (user, bucket) is wholly inside one visit and is reduced by a plain
    aggregate (partial, map-side: a crawler's rows spread over its buckets).
    Only those pieces -- at most one per user per bucket, bounded by the time
    span and not by the number of events -- are then ordered per user and
    merged where the next piece starts within the gap of the previous end.
    Distinct products per visit come from distinct (user, bucket, product)
    rows joined to their visit number.
    """
    gap = gap_minutes * 60_000_000
    bucket = F.floor(F.unix_micros("event_time") / F.lit(gap))
    keyed = clean.select("user_id", "event_time", "product_id", bucket.alias("_bucket"))
    pieces = keyed.groupBy("user_id", "_bucket").agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("user_id").orderBy("_bucket")
    prev_end = F.lag("_end").over(w)
    opens = F.when(prev_end.isNull()
                   | (F.unix_micros("_start") - F.unix_micros(prev_end) > F.lit(gap)), 1).otherwise(0)
    numbered = (pieces.withColumn("_open", opens)
                .withColumn("visit_no", F.sum("_open").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
    visits = numbered.groupBy("user_id", "visit_no").agg(
        F.min("_start").alias("visit_start"), F.max("_end").alias("visit_end"),
        F.sum("_n").cast("bigint").alias("events"))
    products = (
        keyed.select("user_id", "_bucket", "product_id").distinct()
        .join(numbered.select("user_id", "_bucket", "visit_no"), ["user_id", "_bucket"])
        .groupBy("user_id", "visit_no").agg(F.count_distinct("product_id").alias("products"))
    )
    return visits.join(products, ["user_id", "visit_no"]).select(
        "user_id", "visit_no", "visit_start", "visit_end", "events", "products")


def daily_cart_abandonment(clean: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions with a cart, and those that never bought."""
    sessions = (
        _with_session(clean).groupBy("user_session")
        .agg(F.min("event_time").alias("_start"),
             F.max(is_type("cart")).alias("_cart"),
             F.max(is_type("purchase")).alias("_bought"))
        .where(F.col("_cart"))
    )
    return (
        sessions.withColumn("day", utc_day("_start"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("carting_sessions"),
             F.count_if(~F.col("_bought")).alias("abandoned"))
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carting_sessions"))
    )


def cart_to_purchase(clean: DataFrame, within_minutes: int = 60) -> DataFrame:
    """For each distinct cart addition, whether and how soon the user bought that product.

    Carts and purchases of a (user, product) are unioned and ordered by time,
    latest first and purchases before carts at the same instant; the next purchase
    after each cart is then a running minimum, one step per row.
    """
    keys = ["user_id", "product_id", "event_time"]
    carts = (clean.where(is_type("cart")).select(*keys).distinct()
             .withColumn("_kind", F.lit(0)))
    buys = (clean.where(is_type("purchase")).select(*keys).distinct()
            .withColumn("_kind", F.lit(1)))
    w = (Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.min(F.when(F.col("_kind") == 1, F.col("event_time"))).over(w)
    matched = (
        carts.unionByName(buys).withColumn("_next", nxt)
        .where(F.col("_kind") == 0)
        .withColumn("_mins", seconds_between(F.col("_next"), F.col("event_time")) / F.lit(60.0))
        .withColumn("_hit", F.col("_mins").isNotNull() & (F.col("_mins") <= within_minutes))
    )
    return matched.select(
        "user_id", "product_id", F.col("event_time").alias("cart_time"),
        F.col("_hit").alias("purchased"),
        F.when(F.col("_hit"), F.col("_mins")).alias("minutes_to_purchase"))


def purchase_vs_last_view_price(clean: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per distinct purchase, the price of the buyer's last view of that product before it.

    Views and purchases of a (user, product) are unioned and ordered only
    within hour buckets (views first at equal time, higher view prices first),
    so the last view row at or before a purchase in its own hour is the latest
    view, cheapest on ties. Purchases with no such view take the last view of
    the nearest earlier hour, carried forward over a per-(user, product) table
    of at most one row per active hour. A hot (user, product) pair is thus
    never ordered in one task.
    """
    width = bucket_minutes * 60_000_000
    keys = ["user_id", "product_id", "event_time", "price"]
    bucket = F.floor(F.unix_micros("event_time") / F.lit(width)).alias("_b")
    views = (clean.where(is_type("view")).select(*keys).distinct()
             .withColumn("_kind", F.lit(0)).withColumn("_b", bucket))
    buys = (clean.where(is_type("purchase")).select(*keys).distinct()
            .withColumn("_kind", F.lit(1)).withColumn("_b", bucket))
    inner = (Window.partitionBy("user_id", "product_id", "_b")
             .orderBy("event_time", "_kind", F.desc("price"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    view_struct = F.when(F.col("_kind") == 0, F.struct(F.col("event_time").alias("t"),
                                                       F.col("price").alias("p")))
    in_bucket = (views.unionByName(buys)
                 .withColumn("_v", F.last(view_struct, ignorenulls=True).over(inner))
                 .where(F.col("_kind") == 1))
    # Last view of each hour: latest time, then lowest price.
    hour_last = views.groupBy("user_id", "product_id", "_b").agg(
        F.max(F.struct(F.col("event_time").alias("t"), (-F.col("price")).alias("np")))
        .alias("_m"))
    # Within an hour the purchase marker sorts before that hour's view row, so
    # it only sees views of earlier hours.
    across = (Window.partitionBy("user_id", "product_id").orderBy("_b", "_after")
              .rowsBetween(Window.unboundedPreceding, -1))
    buy_hours = (buys.select("user_id", "product_id", "_b").distinct()
                 .withColumn("_after", F.lit(0))
                 .withColumn("_hv", F.lit(None).cast("struct<t:timestamp,p:double>")))
    carried = (
        hour_last.select("user_id", "product_id", "_b", F.lit(1).alias("_after"),
                         F.struct(F.col("_m.t").alias("t"), (-F.col("_m.np")).alias("p"))
                         .alias("_hv"))
        .unionByName(buy_hours)
        .withColumn("_prev", F.last("_hv", ignorenulls=True).over(across))
        .where(F.col("_after") == 0)
        .select("user_id", "product_id", "_b", "_prev")
    )
    return (
        in_bucket.join(carried, ["user_id", "product_id", "_b"], "left")
        .withColumn("_v", F.coalesce("_v", "_prev"))
        .select("user_id", "product_id",
                F.col("event_time").alias("purchase_time"),
                F.col("price").alias("purchase_price"),
                F.col("_v.t").alias("view_time"),
                F.col("_v.p").alias("view_price"),
                (F.col("price") - F.col("_v.p")).alias("price_change"))
    )


def next_category_transitions(clean: DataFrame) -> DataFrame:
    """Counts and probabilities of moving from one category to the next within a session.

    Events are ordered by time, product and category inside each session;
    :func:`successor_pairs` finds each event's successor without ordering a
    whole session in one task.
    """
    pairs = (
        successor_pairs(_with_session(clean), "user_session",
                        ["event_time", "product_id", "category_id"], ["category_id"])
        .groupBy(F.col("category_id_from").alias("from_category"),
                 F.col("category_id_to").alias("to_category"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    out_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return pairs.withColumn("probability", F.col("transitions") / out_total)
