"""Streaming recommendations, re-ranked by each active user's current session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.recommend.interactions import interest_events
from tillhouse.recommend.model import FactorModel
from tillhouse.recommend.top_k import DEFAULT_COUNT, recommend_top_products
from tillhouse.sources.web_events import distinct_events
from tillhouse.storage.tables import replace_table
from tillhouse.storage.views import BATCH_ID_COLUMN, ROWS_PLACEHOLDER
from tillhouse.streaming.runtime import StreamRun
from tillhouse.streaming.sinks import make_batch_table_writer
from tillhouse.streaming.state import fold_by_key

# Weight of the session boost added to the model score. The boost grows logarithmically with the event count.
SESSION_WEIGHT = 0.5

# Each micro-batch stores a list per updated session. Select the list from each user's most recently active session.
LIVE_RECOMMENDATIONS_SQL = f"""SELECT user_id, item_rank, latest.session_id, product_id, session_events, batch_score, score
FROM (
    SELECT user_id, max_by(struct(session_id, items), struct(last_event, {BATCH_ID_COLUMN})) AS latest
    FROM {ROWS_PLACEHOLDER} GROUP BY user_id
) LATERAL VIEW inline(latest.items) item"""

_SESSION_KEYS = ["user_id", "session_id"]


def maintain_live_lists(
    events: DataFrame,
    model: FactorModel,
    path: str,
    run: StreamRun,
    count: int = DEFAULT_COUNT,
    with_strangers: bool = False,
) -> StreamingQuery:
    """Maintain each active user's top ``count`` products, ranked by model score and activity in the latest session.

    Session activity can only increase a score, so the candidates are the model's precomputed top products plus
    the session's products, and no micro-batch rescores the catalogue. Cold-start users are included only if
    ``with_strangers`` is set, with a model score of 0 for every product.
    """
    buckets = run.id_buckets(events.sparkSession)
    deduplicated = distinct_events(
        events,
        [*_SESSION_KEYS, "event_type", "product_id", "timestamp_ms"],
        interest_events,
        buckets,
    )
    interactions = deduplicated.select(
        *_SESSION_KEYS,
        "timestamp_ms",
        "event_id",
        "product_id",
        F.lit(1).cast("bigint").alias("events"),
    )
    sessions = fold_by_key(interactions, _SESSION_KEYS, _aggregate_by_product).drop(
        "before"
    )

    top_products = (
        recommend_top_products(model, count)
        .groupBy("user_id")
        .agg(F.collect_list("product_id").alias("favourites"))
    )
    stored_top_products = replace_table(top_products, run.folder("favourites"))
    fallback_products = (
        model.products.select("product_id").orderBy("product_id").take(count)
        if with_strangers
        else []
    )
    base_candidates = F.coalesce(
        "favourites",
        F.lit([row.product_id for row in fallback_products]).cast("array<string>"),
    )

    def build_recommendations(updated_sessions: DataFrame) -> DataFrame:
        session_products = F.col("after")
        candidate_array = F.arrays_zip(
            F.array_union(session_products["product_id"], base_candidates),
            session_products["events"],
        )
        candidates = updated_sessions.join(
            stored_top_products, "user_id", "left" if with_strangers else "inner"
        ).select(
            *_SESSION_KEYS,
            F.array_max(session_products)
            .dropFields("product_id", "events")
            .alias("last_event"),
            F.inline(candidate_array).alias("product_id", "session_events"),
        )
        return _rank_top_items(
            model.score(
                candidates.fillna(0, "session_events"), "batch_score", unknown=0.0
            ),
            count,
        )

    write_batch = make_batch_table_writer(
        build_recommendations(sessions), path, LIVE_RECOMMENDATIONS_SQL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write and re-read to leave the stateful plan, so adaptive execution can split joins on skewed users or products.
        batch_df.write.parquet(run.folder("changed_sessions"), "overwrite")
        write_batch(
            build_recommendations(
                events.sparkSession.read.schema(batch_df.schema).parquet(
                    run.folder("changed_sessions")
                )
            ),
            batch_id,
        )

    return run.for_each_batch(sessions, process_batch, mode="update")


def _aggregate_by_product(touches: list[dict]) -> list[dict]:
    """Return the latest interaction for each product, with the product's total event count."""
    by_product = {}
    for event in sorted(
        touches, key=lambda event: (event["timestamp_ms"], event["event_id"])
    ):
        previous = by_product.get(event["product_id"], {"events": 0})
        by_product[event["product_id"]] = event | {
            "events": previous["events"] + event["events"]
        }
    return [by_product[product_id] for product_id in sorted(by_product)]


def _rank_top_items(candidates: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy(*_SESSION_KEYS).orderBy(
        F.desc("score"), "product_id"
    )
    item = F.struct("item_rank", "product_id", "session_events", "batch_score", "score")
    return (
        candidates.withColumn(
            "score", F.col("batch_score") + SESSION_WEIGHT * F.log1p("session_events")
        )
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= count)
        .groupBy(*_SESSION_KEYS, "last_event")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
    )
