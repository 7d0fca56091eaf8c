"""Top-k product recommendations per user, and the overall popularity ranking."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_row_number
from tillhouse.recommend import kernels
from tillhouse.recommend.model import FactorModel
from tillhouse.session import materialize, task_count
from tillhouse.storage.tables import replace_table

DEFAULT_COUNT = 5

PRODUCTS_PER_SHELF = 20_000

# Minimum and maximum number of requested results per task, summed over the task's users.
RESULTS_PER_TASK = (10_000, 500_000)


def recommend_top_products(
    model: FactorModel, wanted: DataFrame | int = DEFAULT_COUNT
) -> DataFrame:
    """Return each user's exact top-k products as ``user_id``, ``item_rank``, ``product_id`` and ``score``.

    ``wanted`` is either one count for all users, or a DataFrame of ``user_id`` and ``wanted`` for selected users.
    Each task scores a group of users against one product bucket (``shelf``) and emits only the top results,
    so the cross join is never materialized and neither side is broadcast or collected.
    """
    if isinstance(wanted, int):
        users = model.users.withColumn("wanted", F.lit(wanted))
    else:
        users = model.users.join(wanted, "user_id")
    if model.products.count() <= PRODUCTS_PER_SHELF:
        candidates = _best_per_shelf(
            *(df.withColumn("shelf", F.lit(0)) for df in (users, model.products))
        )
    else:
        candidates = _search_norm_buckets(users, model.products)
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= F.col("wanted"))
        .select("user_id", "item_rank", "product_id", "score")
    )


def publish_top_products(
    model: FactorModel, path: str, count: int = DEFAULT_COUNT
) -> DataFrame:
    """Overwrite and return the table of precomputed recommendations, with scores rounded to three decimals."""
    return replace_table(
        recommend_top_products(model, count).withColumn("score", F.round("score", 3)),
        path,
    )


def popular_products(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by ``user_count``, with their share of all users as ``confidence_score``."""
    num_users = pairs.select("user_id").distinct().count()
    counts = pairs.groupBy("product_id").agg(F.count("*").alias("user_count"))
    order_by = [F.desc("user_count"), "product_id"]
    if count <= PRODUCTS_PER_SHELF:
        top_products = F.sort_array(
            F.collect_list(F.struct(-F.col("user_count"), "product_id", "user_count"))
        )
        ranked = (
            counts.orderBy(*order_by)
            .limit(count)
            .agg(top_products.alias("leaders"))
            .select(F.posexplode("leaders"))
        )
        ranked = ranked.select(
            "col.product_id", "col.user_count", (F.col("pos") + 1).alias("item_rank")
        )
    else:
        ranked = with_row_number(counts, [], order_by, "item_rank").filter(
            F.col("item_rank") <= count
        )
    # Use integer arithmetic for exact half-up rounding; a double could fall just below the midpoint.
    thousandths = F.expr(
        f"(2000 * user_count + {num_users}) div {2 * max(num_users, 1)}"
    )
    return ranked.withColumns(
        {
            "item_rank": F.col("item_rank").cast("int"),
            "confidence_score": thousandths / 1000,
        }
    )


def _search_norm_buckets(users: DataFrame, products: DataFrame) -> DataFrame:
    """Return the top candidates from every bucket that could contain one of a user's top-k products.

    A score is bounded by the product of the two vectors' norms (Teflioudi, Gemulla and Mykytiuk, 2015).
    Products are bucketed by descending norm, and a user's k-th best score in the first bucket prunes all
    buckets whose norms are too small to reach it. Those hold the long tail of products with few users.
    """
    with_norms = products.withColumn("length", _l2_norm("product_vector"))
    ranked = with_row_number(with_norms, [], [F.desc("length"), "product_id"], "shelf")
    product_buckets = materialize(
        ranked.withColumn(
            "shelf", ((F.col("shelf") - 1) / PRODUCTS_PER_SHELF).cast("int")
        )
    )
    max_norms = _collect_bucket_metric(product_buckets, F.max("length"))
    initial_top_k = materialize(
        _best_per_shelf(users.withColumn("shelf", F.lit(0)), product_buckets)
    )

    has_k_results = F.count("*") == F.max("wanted")
    thresholds = initial_top_k.groupBy("user_id").agg(
        F.when(has_k_results, F.min("score")).otherwise(float("-inf")).alias("bar")
    )
    # Add a tolerance so that rounding error cannot prune a product that ties with the threshold.
    padded_user_norm = _l2_norm("user_vector") * (1 + 1e-9)
    candidate_norms = F.filter(
        F.lit(max_norms), lambda norm: norm * F.col("reach") >= F.col("bar")
    )
    user_buckets = materialize(
        users.join(thresholds, "user_id")
        .withColumn("reach", padded_user_norm)
        .select(*users.columns, F.posexplode(candidate_norms).alias("shelf", "length"))
        .filter(F.col("shelf") > 0)
    )
    return initial_top_k.unionByName(_best_per_shelf(user_buckets, product_buckets))


def _best_per_shelf(visits: DataFrame, shelves: DataFrame) -> DataFrame:
    """Return the top ``wanted`` products for each user and bucket (``shelf``) in ``visits``.

    Users are salted and products replicated per salt, so hot buckets are spread over more tasks.
    """
    result_counts = _collect_bucket_metric(visits, F.sum("wanted"))
    salts_per_bucket = [
        task_count(visits.sparkSession, num_results, *RESULTS_PER_TASK)
        for num_results in result_counts
    ]
    salt_count = F.get(F.lit(salts_per_bucket), "shelf")

    def group_by_salted_bucket(rows: DataFrame, salt: Column) -> GroupedData:
        return (
            rows.withColumn("lane", salt)
            .repartition(sum(salts_per_bucket), "shelf", "lane")
            .groupBy("shelf", "lane")
        )

    return (
        group_by_salted_bucket(visits, F.pmod(F.hash("user_id"), salt_count))
        .cogroup(
            group_by_salted_bucket(
                shelves, F.explode(F.sequence(F.lit(0), salt_count - 1))
            )
        )
        .applyInArrow(
            kernels.best_in_block,
            "user_id string, wanted int, product_id string, score double",
        )
    )


def _collect_bucket_metric(rows: DataFrame, agg_expr: Column) -> list:
    """Collect ``agg_expr`` for each bucket up to the last non-empty one, using 0 for empty buckets."""
    metric_by_bucket = dict(rows.groupBy("shelf").agg(agg_expr).collect())
    return [
        metric_by_bucket.get(bucket, 0)
        for bucket in range(max(metric_by_bucket, default=0) + 1)
    ]


def _l2_norm(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), F.hypot)
