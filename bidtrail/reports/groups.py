"""Entity resolution reports: relisted items and seller name aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.text import is_blank
from bidtrail.functions.times import HOUR, period_index
from bidtrail.operators.components import connected_components
from bidtrail.operators.keyed import salted_join, top_n_per_key
from bidtrail.operators.sequences import (
    min_before,
    position,
    with_chunked_windows,
    total,
)
from bidtrail.schemas import LOT_ID_COLUMNS
from bidtrail.sources.workspace import checkpoint


def relisted_items(lots: DataFrame, max_lots_per_photo: int = 20) -> DataFrame:
    """Group lots that share photos, directly or transitively, and number them in listing order.

    A photo used by more than ``max_lots_per_photo`` lots is treated as a stock photo and ignored.
    """
    lots_with_images = lots.filter(F.size("lot_images") > 0).select(
        *LOT_ID_COLUMNS, "scraped_at", "lot_images"
    )
    # Checkpoint to keep the node IDs stable; otherwise every evaluation would regenerate them.
    nodes = checkpoint(
        lots_with_images.withColumn("node", F.monotonically_increasing_id())
    )

    # One lot over the limit is enough to detect a stock photo, so cap the collected lists there.
    node_images = nodes.select(
        "node", F.explode(F.array_distinct("lot_images")).alias("url")
    )
    shared_images = (
        top_n_per_key(node_images, ["url"], ["node"], max_lots_per_photo + 1)
        .groupBy("url")
        .agg(F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes").between(2, max_lots_per_photo))
    )
    components = connected_components(
        shared_images.select(F.explode("nodes"), F.array_min("nodes"))
    )
    members = nodes.join(
        components.union(components.select("root", "root").distinct()), "node"
    )

    is_undated = F.col("scraped_at").isNull()
    order_cols = ["undated", "scraped_at", *LOT_ID_COLUMNS]
    # Chunk dated lots by hour. Undated lots sort last and are chunked by seller and sale.
    chunk = F.struct(
        is_undated,
        period_index(F.col("scraped_at"), HOUR),
        F.when(is_undated, F.struct(*LOT_ID_COLUMNS[:2])),
    )
    ranked = with_chunked_windows(
        members.select(
            "root", is_undated.alias("undated"), "scraped_at", *LOT_ID_COLUMNS
        ),
        ["root"],
        order_cols,
        chunk,
        earlier=position(),
        earliest=min_before(F.struct(*order_cols)),
        group_size=total(F.lit(1)),
    )
    return ranked.select(
        *LOT_ID_COLUMNS,
        *(
            F.coalesce(f"earliest.{name}", name).alias(f"first_{name}")
            for name in LOT_ID_COLUMNS
        ),
        (F.col("earlier") + 1).alias("listing_no"),
        "group_size",
    )


def seller_aliases(
    sales: DataFrame, sale_sightings: DataFrame, lots: DataFrame
) -> DataFrame:
    """Group seller names that share a sale, directly or transitively."""
    seller = F.col("auctioneer")
    from_sales, from_sightings, from_lots = (
        df.select("auction_id", seller) for df in (sales, sale_sightings, lots)
    )
    all_pairs = from_sales.union(from_sightings).union(from_lots)
    sale_sellers = checkpoint(
        all_pairs.distinct().filter(~is_blank(seller) & (F.col("auction_id") != ""))
    )

    # Link each name to its sale's minimum name, which connects them without generating all pairs.
    hubs = sale_sellers.groupBy("auction_id").agg(F.min(seller).alias("hub"))
    edges = salted_join(sale_sellers, hubs, ["auction_id"], ["auctioneer"], salts=2)
    components = connected_components(
        edges.filter(seller != F.col("hub")).select(seller, "hub").distinct()
    )

    # Each sale has exactly one hub, so counting sales by hub avoids double counting in a group.
    seller_stats = checkpoint(
        edges.groupBy(seller)
        .agg(
            F.count("*").alias("sales"),
            F.count_if(seller == F.col("hub")).alias("hub_of"),
        )
        .join(components.withColumnRenamed("node", "auctioneer"), "auctioneer", "left")
        .withColumn("root", F.coalesce("root", seller))
    )
    groups = seller_stats.groupBy("root").agg(
        F.min_by(seller, F.struct(-F.col("sales"), seller)).alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("hub_of").alias("group_sales"),
    )
    return salted_join(seller_stats, groups, ["root"], ["auctioneer"], salts=2).select(
        seller, "group_name", "group_size", "group_sales"
    )
