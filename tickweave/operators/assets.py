"""Cross rates: triangular arbitrage gaps and conversion rates to a common currency."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, struct, when

from tickweave.functions.clock import HOUR_US, floor_timestamp, utc_date
from tickweave.operators.trades import last_price, filter_valid_trades
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin

_LEGS = ("first_leg", "second_leg", "direct_leg")
_RATES_SCHEMA = (
    "trade_date date, asset string, hops int, via_symbol string, rate double"
)


def find_triangles(instruments: DataFrame) -> DataFrame:
    """Find all instrument triples A/B, B/C and A/C over three distinct assets."""
    pairs = instruments.filter(col("base_asset") != col("quote_asset")).select(
        "symbol", "base_asset", "quote_asset"
    )
    # Avoid quote-to-quote join fan-out: thousands of pairs share a quote asset, few share a base.
    return (
        pairs.toDF("first_leg", "a", "b")
        .join(pairs.toDF("second_leg", "b", "c"), "b")
        .join(pairs.toDF("direct_leg", "a", "c"), ["a", "c"])
        .select(*_LEGS)
    )


def compute_triangular_gaps(points: DataFrame, instruments: DataFrame) -> DataFrame:
    """Summarize the ratio of the implied cross rate to the direct price per triangle and hour.

    The second leg is joined last to limit fan-out: a major pair is the second leg of many
    triangles, so joining it first would replicate its entire series for each one.
    """

    def select_leg_prices(leg: str) -> DataFrame:
        prices = points.select("symbol", "point_time", "average_price")
        return prices.toDF(leg, "point_time", f"{leg}_price")

    ratio = col("first_leg_price") * col("second_leg_price") / col("direct_leg_price")
    return (
        lookup_join(
            select_leg_prices("first_leg"), find_triangles(instruments), ["first_leg"]
        )
        .join(select_leg_prices("direct_leg"), ["point_time", "direct_leg"])
        .join(select_leg_prices("second_leg"), ["point_time", "second_leg"])
        .groupBy(*_LEGS, floor_timestamp("point_time", HOUR_US).alias("hour_start"))
        .agg(
            count("*").alias("n_points"),
            avg(ratio).alias("mean_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def compute_conversion_rates(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each asset's daily rate in the most common quote asset via the shortest pair path.

    A single breadth-first search covers all days, with one join per hop.
    """
    quote_counts = instruments.groupBy("quote_asset").count()
    most_common_quote = min_by("quote_asset", struct(-col("count"), "quote_asset"))
    root_asset = quote_counts.agg(most_common_quote).first()[0]
    if root_asset is None:
        return trades.sparkSession.createDataFrame([], _RATES_SCHEMA)
    daily_closes = (
        filter_valid_trades(trades)
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(last_price().alias("price"))
    )
    listed_pairs = instruments.select("symbol", "base_asset", "quote_asset")
    # Collapse each day's unlisted symbols into one null edge so the day stays in the result.
    is_listed = col("base_asset").isNotNull()
    edges = (
        lookup_join(daily_closes, listed_pairs, ["symbol"], "left")
        .withColumns({name: when(is_listed, col(name)) for name in ("symbol", "price")})
        .distinct()
    )
    return _bfs_with_joins(pin(edges), root_asset)


def _bfs_with_joins(edges: DataFrame, root_asset: str) -> DataFrame:
    edge_columns = ("trade_date", "via_symbol", "near", "asset", "times", "per")
    one = lit(1.0)
    to_base = edges.select(
        "trade_date", "symbol", "quote_asset", "base_asset", "price", one
    )
    to_quote = edges.select(
        "trade_date", "symbol", "base_asset", "quote_asset", one, "price"
    )
    directed_edges = to_base.toDF(*edge_columns).union(to_quote.toDF(*edge_columns))

    trade_dates = edges.select("trade_date").distinct()
    root = {
        "asset": lit(root_asset),
        "hops": lit(0),
        "via_symbol": lit(None).cast("string"),
    }
    levels = [pin(trade_dates.withColumns({**root, "rate": one}))]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select("trade_date", col("asset").alias("near"), "rate")
        # Edges are bidirectional, so a hop can only revisit assets in the last two BFS levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        rate = col("rate") * col("times") / col("per")
        neighbours = (
            directed_edges.join(frontier, ["trade_date", "near"])
            .groupBy("trade_date", "asset")
            .agg(
                lit(len(levels)).alias("hops"),
                F.min("via_symbol").alias("via_symbol"),
                min_by(rate, "via_symbol").alias("rate"),
            )
        )
        levels.append(pin(neighbours.join(visited, ["trade_date", "asset"], "anti")))
    return reduce(DataFrame.unionByName, levels)
