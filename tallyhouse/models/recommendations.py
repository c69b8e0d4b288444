"""Recommendations of products that customers have not purchased yet.

Label propagation detects communities in the bipartite purchase graph: customers and products alternately
adopt the label whose edge weight most exceeds its expected value. A product's score in a community is the
number of members who bought it, with heavy buyers down-weighted, plus a small global popularity prior.

All members of a community share one product ranking, so only a customer's top unpurchased products need to be
considered. Every step is therefore linear in the number of purchases, and the top-N result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import (
    aggregate,
    scalar_aggregate,
    union_by_name,
    with_sql_columns,
)
from tallyhouse.operators.joins import lookup, choose_lookup_join
from tallyhouse.operators.ranking import running_totals, top_per_group
from tallyhouse.sources.scratch import Scratch, materialize

PROPAGATION_ROUNDS = 4

# Weight of the global popularity prior in each community, as a pseudocount of purchases.
PRIOR_PURCHASES = 10

RANKS_PER_CHUNK = 10_000

# Group key for the global popularity ranking. Communities are labelled with a product name.
GLOBAL_GROUP = "struct(true AS is_all, '' AS name)"


def recommend(orders: DataFrame, count: int = 10, test_days: int = 90) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, holding out the last ``test_days`` from training.

    ``bought_later`` indicates whether the customer bought the product during the holdout period.
    """
    latest_date = scalar_aggregate(orders, "max(order_date)")
    flagged_orders = orders.filter("customer_id IS NOT NULL").withColumn(
        "is_test", F.datediff(latest_date, "order_date") < test_days
    )
    with Scratch(orders.sparkSession) as scratch:
        purchases = scratch.materialize(
            aggregate(
                flagged_orders,
                ["customer_id", "product_name"],
                times="count_if(NOT is_test)",
                later="bool_or(is_test)",
            )
        )
        train_purchases = purchases.filter("times > 0")
        products, customers = (
            scratch.materialize(
                aggregate(
                    train_purchases,
                    [node_key],
                    degree="sum(times)",
                    partners="count(*)",
                )
            )
            for node_key in ("product_name", "customer_id")
        )
        members = _detect_communities(
            scratch, train_purchases, products, customers
        ).join(customers, "customer_id")
        members = scratch.materialize(
            members.selectExpr(
                "customer_id",
                "struct(false AS is_all, label AS name) AS taste",
                "partners AS bought",
            )
        )
        memberships = union_by_name(
            [members, with_sql_columns(members, taste=GLOBAL_GROUP)]
        )
        scored = lookup(
            _select_candidate_ranks(memberships, count),
            scratch.materialize(_rank_products(train_purchases, products, members)),
            ["taste", "rank"],
        )
        top_products = top_per_group(
            _exclude_purchased(scored, purchases),
            ["customer_id"],
            "score DESC, product_name",
            count,
        )
        return materialize(
            top_products.select(
                "customer_id", "position", "product_name", "bought_later"
            )
        )


def _detect_communities(
    scratch: Scratch, edges: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Assign each customer a community ``label``. Each update maximizes the gain in bipartite modularity."""
    total_weight, max_label_bytes = products.selectExpr(
        "coalesce(sum(degree), 1)", "coalesce(max(octet_length(product_name)), 0)"
    ).first()
    # Label tables always have one row per node, so choose each side's join strategy once from its worst-case size.
    join_strategies = {
        node_key: choose_lookup_join(
            with_sql_columns(members, label=f"space({max_label_bytes})")
        )
        for node_key, members in (
            ("product_name", products),
            ("customer_id", customers),
        )
    }

    def propagate_labels(
        source_labels: DataFrame,
        source_key: str,
        target_nodes: DataFrame,
        target_key: str,
    ) -> DataFrame:
        label_degrees = aggregate(source_labels, ["label"], mass="sum(degree)")
        labelled_edges = join_strategies[source_key](
            edges,
            source_labels.drop("degree").join(label_degrees, "label"),
            [source_key],
        )
        label_weights = aggregate(
            labelled_edges, [target_key, "label", "mass"], times="sum(times)"
        ).join(target_nodes, target_key)
        best_label = (
            f"max(struct(times - double(degree) * mass / {total_weight}, label)).label"
        )
        return scratch.materialize(
            aggregate(label_weights, [target_key, "degree"], label=best_label)
        )

    product_labels = products.selectExpr(
        "product_name", "degree", "product_name AS label"
    )
    customer_labels = propagate_labels(
        product_labels, "product_name", customers, "customer_id"
    )
    for _ in range(PROPAGATION_ROUNDS - 1):
        product_labels = propagate_labels(
            customer_labels, "customer_id", products, "product_name"
        )
        customer_labels = propagate_labels(
            product_labels, "product_name", customers, "customer_id"
        )
    return customer_labels.drop("degree")


def _rank_products(
    train_purchases: DataFrame, products: DataFrame, members: DataFrame
) -> DataFrame:
    """Score and rank the products purchased in each community (``taste``), and all products in the global group."""
    priors = products.withColumn(
        "prior",
        PRIOR_PURCHASES
        * F.col("partners")
        / scalar_aggregate(products, "sum(partners)"),
    )
    # Integer sums are order-independent, which keeps ties deterministic across runs.
    member_purchases = lookup(train_purchases, members, ["customer_id"])
    votes = aggregate(
        member_purchases,
        ["taste", "product_name"],
        votes="sum(bigint(1e6 / sqrt(bought)))",
    )
    scores = union_by_name(
        [
            votes.join(priors, "product_name").selectExpr(
                "taste", "product_name", "votes / 1e6 + prior AS score"
            ),
            priors.selectExpr(
                f"{GLOBAL_GROUP} AS taste", "product_name", "prior AS score"
            ),
        ]
    )
    return running_totals(
        scores, [F.desc("score"), "product_name"], {"rank": "1"}, ["taste"]
    ).drop("rank_overall")


def _select_candidate_ranks(memberships: DataFrame, count: int) -> DataFrame:
    """Generate enough top ranks per customer and ranking to leave ``count`` after excluding past purchases.

    Ranks are exploded in chunks across multiple tasks to avoid skew from heavy buyers.
    """
    chunks = with_sql_columns(
        with_sql_columns(memberships, last=f"bought + {count}"),
        first=f"explode(sequence(1L, last, {RANKS_PER_CHUNK}))",
    )
    ranks_expr = f"explode(sequence(first, least(first + {RANKS_PER_CHUNK - 1}, last)))"
    return chunks.repartition("customer_id", "first").selectExpr(
        "customer_id", "taste", f"{ranks_expr} AS rank"
    )


def _exclude_purchased(scored: DataFrame, purchases: DataFrame) -> DataFrame:
    """Deduplicate candidates and drop already purchased products, using a union and aggregation instead of a join."""
    candidates = aggregate(
        union_by_name(
            [scored.select("customer_id", "product_name", "score"), purchases]
        ),
        ["customer_id", "product_name"],
        score="max(score)",
        is_owned="count_if(times > 0) > 0",
        bought_later="count_if(later) > 0",
    )
    return candidates.filter("score IS NOT NULL AND NOT is_owned")
