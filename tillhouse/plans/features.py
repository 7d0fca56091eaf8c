"""Per-user purchase features: computation, lookup and staleness checks."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.times import utc_day
from tillhouse.operators.ordered import running_totals
from tillhouse.storage.tables import read_table, replace_table


def purchase_features(orders: DataFrame) -> DataFrame:
    """Compute each user's order count, total value and average order value, regardless of order status."""
    return orders.groupBy("user_id").agg(
        F.count("order_id").alias("total_purchases"),
        F.sum("total_amount").alias("lifetime_value"),
        F.avg("total_amount").alias("average_order_value"),
    )


def rebuild_features(
    spark: SparkSession, silver_path: str, features_path: str
) -> DataFrame:
    """Recompute features from silver, add the run timestamp, then overwrite and return the feature table."""
    features = purchase_features(read_table(spark, silver_path))
    return replace_table(
        features.withColumn("features_updated_at", F.current_timestamp()), features_path
    )


def look_up_features(requests: DataFrame, features_path: str) -> DataFrame:
    """Join the stored purchase count and lifetime value to ``requests`` on ``user_id``. Unknown users get nulls.

    Both sides are plain scans, so adaptive query execution handles skewed user IDs automatically.
    """
    features = read_table(requests.sparkSession, features_path)
    feature_cols = ["total_purchases", "lifetime_value"]
    return requests.join(
        features.select("user_id", *feature_cols), "user_id", "left"
    ).select(*requests.columns, *feature_cols)


def features_as_of(requests: DataFrame, time_col: str, history: DataFrame) -> DataFrame:
    """Add each user's purchase count and lifetime value as of the request's timestamp in ``time_col``.

    This point-in-time lookup keeps later orders, updates and deletes from leaking into training data.
    Each order version in ``effective_history`` is added at ``valid_from`` and retracted at ``valid_to``,
    so a request reads a running total instead of being joined to the user's orders.
    """
    measures = {
        "total_purchases": F.lit(1),
        **money.to_retractable_parts("total_amount", "lifetime_value"),
    }
    validity_bounds = F.stack(
        F.lit(2), "valid_from", F.lit(True), "valid_to", F.lit(False)
    )
    ever_valid = F.col("is_current") | (F.col("valid_to") > F.col("valid_from"))
    deltas = (
        history.filter(ever_valid & F.isnotnull("user_id"))
        .select("user_id", "total_amount", validity_bounds.alias(time_col, "begins"))
        .filter(F.isnotnull(time_col))
        .groupBy("user_id", time_col)
        .agg(
            *(
                F.sum(F.when(F.col("begins"), measure).otherwise(-measure)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    timeline = requests.withColumn("_asked", F.xxhash64("*")).unionByName(
        deltas, allowMissingColumns=True
    )
    lifetime_value = F.expr(money.from_retractable_parts_sql("lifetime_value")).alias(
        "lifetime_value"
    )
    return (
        running_totals(
            timeline, ["user_id"], [time_col, F.asc_nulls_first("_asked")], *measures
        )
        .filter(F.isnotnull("_asked"))
        .select(*requests.columns, "total_purchases", lifetime_value)
        .fillna(0, "total_purchases")
    )


def rfm_profile(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per user from orders before ``as_of``, including undated ones."""
    is_eligible = F.isnull("created_at") | (
        F.col("created_at") < datetime.combine(as_of, time.min, UTC)
    )
    return (
        orders.filter(is_eligible)
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_order_at"),
            F.datediff(F.lit(as_of), utc_day(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )


def find_outdated_features(stored_features: DataFrame, orders: DataFrame) -> DataFrame:
    """Return users whose stored features are ``missing``, ``orphaned`` or ``stale`` compared with ``orders``."""

    def select_with_prefix(features: DataFrame, prefix: str) -> DataFrame:
        return features.filter(F.isnotnull("user_id")).select(
            "user_id",
            F.col("total_purchases").alias(f"{prefix}_purchases"),
            F.coalesce("lifetime_value", F.lit(0.0)).alias(f"{prefix}_value"),
        )

    state = (
        F.when(F.isnull("stored_purchases"), "missing")
        .when(F.isnull("current_purchases"), "orphaned")
        .when(F.col("stored_purchases") != F.col("current_purchases"), "stale")
        .when(money.amounts_differ("stored_value", "current_value"), "stale")
    )
    return (
        select_with_prefix(stored_features, "stored")
        .join(
            select_with_prefix(purchase_features(orders), "current"), "user_id", "full"
        )
        .withColumn("state", state)
        .filter(F.isnotnull("state"))
        .select(
            "user_id",
            "state",
            "stored_purchases",
            "current_purchases",
            "stored_value",
            "current_value",
        )
    )
