"""Approximate reports that use sketches and sampling to trade a small, known error for much less shuffling."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import ORDER_MONTH, ORDER_YEAR
from tallyhouse.functions.measures import ORDER_COUNT
from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# 2^14 registers take 8 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of salt buckets used to pre-merge a region's per-task sketches.
SKETCH_PARTITIONS = 1024

# Sampling splits the hash range into 2^16 buckets, so only one bucket per stratum needs sorting.
BUCKET_BITS = 16
STRATUM_COLUMNS = ("region", "category")


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customer IDs per month, region and category."""
    # Prefix the IDs because the sketch ignores empty strings, which are valid IDs here.
    return aggregate(
        with_sql_columns(orders, month=ORDER_MONTH),
        ["month", "region", "category"],
        orders=ORDER_COUNT,
        sketch=f"hll_sketch_agg(concat('#', customer_id), {HLL_LG_CONFIG_K})",
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customer counts from the sketches alone."""
    with_level = with_sql_columns(
        sketches, level="explode(array('month', 'year', 'all'))"
    )
    with_period = with_sql_columns(
        with_level,
        period="CASE level WHEN 'month' THEN month WHEN 'year' THEN trunc(month, 'year') END",
    )
    keys = ["level", "period", "region", "category"]
    return aggregate(
        with_period,
        keys,
        orders="sum(orders)",
        customers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 revenue per year, region and category, with rank error within ``1/accuracy``."""
    keys = ["order_year", "region", "category"]
    probabilities = ", ".join(map(str, QUANTILES.values()))
    cents_expr = f"percentile_approx(bigint(revenue * 100), array({probabilities}), {int(accuracy)})"
    aggregated = aggregate(
        with_sql_columns(orders, order_year=ORDER_YEAR),
        keys,
        orders=ORDER_COUNT,
        cents=cents_expr,
    )
    quantile_exprs = {
        name: f"CAST(cents[{index}] * 0.01 AS decimal(12,2))"
        for index, name in enumerate(QUANTILES)
    }
    return with_sql_columns(aggregated, **quantile_exprs).drop("cents")


def find_heavy_hitters(
    orders: DataFrame, min_share: float = 0.005, lanes: int = SKETCH_PARTITIONS
) -> DataFrame:
    """Find products with roughly ``min_share`` or more of a region's orders, using one small top-k sketch per task.

    The sketch error is below ``0.1 * min_share``, so filtering at ``0.9 * min_share`` keeps every product that
    reaches ``min_share`` and none below ``0.8 * min_share``. The bound holds for any merge order, so sketches are
    pre-merged in ``lanes`` salt buckets to avoid sending all of a large region's sketches to one task.
    That extra shuffle is skipped when the input has at most ``lanes`` partitions, as there is nothing to pre-merge.
    """
    top_k = round(1.25 / min_share)
    max_tracked = round(50 / min_share)
    projected = orders.select("region", "product_name")
    sketch_expr = f"approx_top_k_accumulate(product_name, {max_tracked})"
    if projected.rdd.getNumPartitions() <= lanes:
        merged = aggregate(
            projected, ["region"], region_orders=ORDER_COUNT, sketch=sketch_expr
        )
    else:
        salted = with_sql_columns(
            projected, lane=f"spark_partition_id() % {int(lanes)}"
        )
        partial_sketches = aggregate(
            salted, ["region", "lane"], orders=ORDER_COUNT, sketch=sketch_expr
        )
        merged = aggregate(
            partial_sketches,
            ["region"],
            region_orders="sum(orders)",
            sketch=f"approx_top_k_combine(sketch, {max_tracked})",
        )
    region_top_k = with_sql_columns(
        merged, frequent=f"approx_top_k_estimate(sketch, {top_k})"
    )
    products = region_top_k.selectExpr(
        "region",
        "inline(frequent) AS (product_name, estimated_orders)",
        "region_orders",
    )
    return products.filter(f"estimated_orders >= {0.9 * min_share} * region_orders")


def draw_stratified_sample(
    orders: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` orders per region and category, with weights that sum to n.

    Orders with the smallest ID hashes are selected, so the sample is deterministic.
    Row counts per hash bucket determine which buckets are included in full; only orders in the
    cutoff bucket are selected by rank.
    """
    columns = ["order_id", "order_date", *STRATUM_COLUMNS, "revenue"]
    hashed = with_sql_columns(
        orders.select(*columns), draw=f"xxhash64({int(seed)}, order_id)"
    )
    bucketed = with_sql_columns(hashed, slot=f"shiftright(draw, {64 - BUCKET_BITS})")
    candidates = lookup(
        bucketed,
        materialize(_find_cutoff_buckets(bucketed, downsample_factor)),
        STRATUM_COLUMNS,
    ).filter("slot <= last_slot")
    rank_expr = "row_number() OVER (PARTITION BY region, category, slot ORDER BY draw, order_id)"
    return (
        with_sql_columns(candidates, rank=rank_expr)
        .filter("slot < last_slot OR rank <= wanted")
        .select(*columns, "weight")
    )


def _find_cutoff_buckets(bucketed: DataFrame, downsample_factor: int) -> DataFrame:
    """Return each stratum's last sampled bucket, the number of orders to take from it (``wanted``) and the weight."""
    window_spec = "PARTITION BY region, category ORDER BY slot"
    bucket_counts = with_sql_columns(
        aggregate(bucketed, [*STRATUM_COLUMNS, "slot"], size="count(*)"),
        reached=f"sum(size) OVER ({window_spec})",
        n=f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    cutoffs = with_sql_columns(
        bucket_counts, k=f"(n + {downsample_factor - 1}) DIV {downsample_factor}"
    ).filter("reached >= k AND reached - size < k")
    return cutoffs.selectExpr(
        *STRATUM_COLUMNS,
        "slot AS last_slot",
        "k - (reached - size) AS wanted",
        "n / k AS weight",
    )
