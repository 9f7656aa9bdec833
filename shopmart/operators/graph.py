"""Graph algorithms over shopping behaviour, written as iterative DataFrame jobs.

Each iteration is a join plus an aggregate, and its result is stored in the session's
checkpoint folder, so a lost executor never replays more than one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.sequences import successor_pairs
from shopmart.session import checkpoint_root
from shopmart.sources.store import stored


def browsing_edges(clean: DataFrame) -> DataFrame:
    """Weighted product-to-next-product edges within sessions (time, then product order)."""
    steps = successor_pairs(clean.where(F.col("user_session").isNotNull()), "user_session",
                            ["event_time", "product_id"], ["product_id"])
    return (steps.where(F.col("product_id_to") != F.col("product_id_from"))
            .groupBy(F.col("product_id_from").alias("src"), F.col("product_id_to").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank over weighted edges (src, dst, w); ranks sum to 1.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), D the rank held by
    nodes without out-edges. Iterates until the largest change of any rank
    between checks is below ``tol`` times the smallest possible rank; raises an
    error if ``max_iter`` iterations do not get there.
    """
    edges = stored(edges, "rank-edges")
    out_w = stored(edges.groupBy("src").agg(F.sum("w").alias("_W")), "rank-weights")
    links = stored(edges.join(out_w, "src")
                   .select("src", "dst", (F.col("w") / F.col("_W")).alias("p")), "rank-links")
    nodes = (edges.select(F.col("dst").alias("node")).distinct()
             .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("sink")), "node", "full")
             .select("node", F.coalesce("sink", F.lit(True)).alias("sink")))
    nodes = stored(nodes, "rank-nodes")
    n = nodes.count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "product_id bigint, pagerank double")
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in range(1, max_iter + 1):
        dangling = F.coalesce(ranks.where("sink").agg(F.sum("rank")).scalar(), F.lit(0.0))
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        # Stored every iteration: the next one reads it several times, and Spark knows that
        # ranks are few next to links, so that links stay where they are.
        ranks = stored(ranks.join(contrib, "node", "left").select(
            "node", "sink", F.col("rank").alias("_old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n)))
            .alias("rank")), "ranks")
        if i % check_every == 0 or i == max_iter:
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if change < tol * base:
                break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} iterations")
    return ranks.select(F.col("node").alias("product_id"), F.col("rank").alias("pagerank"))


def category_links(clean: DataFrame) -> DataFrame:
    """Edges between categories sharing a product: each category to the product's smallest one.

    A star per product keeps connectivity without listing every pair of its
    categories.
    """
    pc = clean.select("product_id", "category_id").distinct()
    smallest = pc.groupBy("product_id").agg(F.min("category_id").alias("hub"))
    return (pc.join(smallest, "product_id")
            .where(F.col("category_id") != F.col("hub"))
            .select(F.col("category_id").alias("a"), F.col("hub").alias("b")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, label) where label is the smallest vertex id reachable.

    ``vertices`` has column ``v``; ``edges`` has ``a``, ``b``. Every round takes the
    smallest label among the neighbours and then the label of that label, so long
    chains shrink by half; rounds go on until no label changes.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    while True:
        msgs = (both.join(labels.withColumnRenamed("v", "a"), "a")
                .groupBy(F.col("b").alias("v")).agg(F.min("label").alias("_m")))
        near = labels.join(msgs, "v", "left").select(
            "v", F.col("label").alias("_old"), F.least("label", "_m").alias("_near")).checkpoint()
        jump = near.select(F.col("v").alias("_near"), F.col("_near").alias("_far"))
        new = (near.join(jump, "_near", "left")
               .select("v", "_old", F.least("_near", "_far").alias("label")).checkpoint())
        labels = new.select("v", "label")
        if new.where("label != _old").isEmpty():
            return labels


def linked_categories(clean: DataFrame) -> DataFrame:
    """Connected components of categories linked by shared products, with their sizes."""
    vertices = clean.select(F.col("category_id").alias("v")).distinct()
    labels = connected_components(vertices, category_links(clean))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("category_id"), F.col("label").alias("component_id"), "component_size")
