"""Test models against simple baselines on held-out data and against known results on small tables."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyhouse.models import (
    baskets,
    churn,
    clusters,
    forecast,
    product_names,
    queries,
    recommendations,
    segments,
)
from tallyhouse.operators import joins
from tallyhouse.reports.duckdb_sql import CUSTOMER_ACTIVITY
from tallyhouse.sources.datasets import read_orders
from tests.builders import catalog, make_df, orders, values
from tests.compare import assert_matches_sql, assert_same_table


def read_stored_orders(folder):
    orders_pdf = pd.read_parquet(f"{folder}/stored_orders.parquet")
    month_index = pd.Series(
        [day.year * 12 + day.month for day in orders_pdf.order_date], dtype=int
    )
    day_index = pd.Series([day.toordinal() for day in orders_pdf.order_date], dtype=int)
    return orders_pdf.assign(
        months_ago=month_index.max() - month_index, days_ago=day_index.max() - day_index
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.revenue_forecast,
        queries.customer_churn,
        queries.customer_clusters,
        queries.segment_imputation,
        queries.product_recommendations,
        queries.consolidated_product_totals,
        queries.phone_order_products,
    ],
)
def test_empty_input_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.segment_imputation,
        queries.product_recommendations,
        queries.product_name_consolidation,
        queries.customer_identity_groups,
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, folders, configure, query
):
    expected = query(spark, folders["awkward"]).toArrow()
    configure(joins.BROADCAST_LIMIT_SETTING, 0)
    configure(joins.ROWS_PER_SALT_SETTING, 10)
    assert_same_table(query(spark, folders["awkward"]).toArrow(), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, folders):
    orders_pdf = read_stored_orders(folders["generated"])
    revenue = orders_pdf.groupby(["region", "category", "months_ago"]).revenue.sum()
    rows = (
        queries.revenue_forecast(spark, folders["generated"])
        .orderBy("region", "category", "month")
        .collect()
    )
    assert [row.kind for row in rows] == (["test"] * 6 + ["future"] * 6) * len(
        orders_pdf.groupby(["region", "category"])
    )
    error = naive_error = 0
    for index, row in enumerate(rows):
        months_ago = 5 - index % 12
        assert row.actual == (
            revenue.get((row.region, row.category, months_ago), 0)
            if months_ago >= 0
            else None
        )
        if row.kind == "test":
            error += abs(row.forecast - float(row.actual))
            naive_error += abs(
                float(
                    revenue.get((row.region, row.category, months_ago + 12), 0)
                    - row.actual
                )
            )
    assert error < naive_error


def test_forecast_extrapolates_seasonality_and_trend_without_leakage(spark):
    def order_count(year, month):
        return (5 if month == 2 else 1) * {2021: 4, 2022: 6, 2023: 9}[year]

    months = [(year, month) for year in (2021, 2022, 2023) for month in range(1, 13)]
    history = [
        {"order_date": date(year, month, 9)}
        for year, month in months
        for _ in range(order_count(year, month))
    ]
    outlier = {"order_date": "2024-06-30", "region": "West", "revenue": "1000000"}
    test_df = (
        forecast.forecast_revenue(orders(spark, *history, outlier))
        .where("kind = 'test'")
        .orderBy("region", "month")
    )
    expected = [90 * order_count(2023, month) * 1.5 for month in range(1, 7)]
    assert values(test_df, "forecast") == pytest.approx(expected + [0] * 6, rel=0.1)


def test_forecast_is_comparable_to_naive_baseline_with_per_series_seasonality(
    spark, folders
):
    off_season = "category = 'Furniture' AND month(order_date) > 6 OR category = 'Technology' AND month(order_date) <= 6"
    orders_df = read_orders(spark, folders["generated"]).where(
        f"NOT ({off_season}) OR pmod(xxhash64(order_id), 2) = 0"
    )
    prior_year_df = orders_df.selectExpr(
        "region",
        "category",
        "add_months(trunc(order_date, 'month'), 12) AS month",
        "revenue",
    )
    test_df = forecast.forecast_revenue(orders_df).where("kind = 'test'")
    joined_df = test_df.join(
        prior_year_df.groupBy("region", "category", "month").sum("revenue"),
        ["region", "category", "month"],
        "left",
    )
    error, naive_error = joined_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(coalesce(`sum(revenue)`, 0) - actual))"
    ).first()
    assert error <= 1.1 * float(naive_error)


def test_forecast_is_near_mean_for_short_history(spark):
    forecast_df = forecast.forecast_revenue(
        orders(spark, {"order_date": "2024-01-01"}, {"order_date": "2024-03-01"})
    )
    assert values(forecast_df.orderBy("month"), "forecast") == pytest.approx(
        [0] * 6 + [60] * 6, rel=0.01
    )


def reference_auc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    n_pos = labels.sum()
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def test_churn_auc_beats_recency_baseline(spark, folders):
    orders_pdf = read_stored_orders(folders["generated"])
    churn_pdf = (
        queries.customer_churn(spark, folders["generated"])
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
    )
    recency = (
        orders_pdf[orders_pdf.days_ago >= 180].groupby("customer_id").days_ago.min()
        - 180
    )
    assert churn_pdf.recency_days.to_dict() == recency.to_dict()
    assert set(churn_pdf.index[~churn_pdf.churned]) == set(
        orders_pdf[orders_pdf.days_ago < 180].customer_id
    ) & set(recency.index)
    assert churn_pdf.risk.between(0, 1).all()
    assert reference_auc(churn_pdf.risk, churn_pdf.churned) > reference_auc(
        churn_pdf.recency_days, churn_pdf.churned
    )


def test_churn_risk_ignores_orders_after_cutoff(spark, folders):
    orders_df = read_orders(spark, folders["generated"])
    (max_date,) = orders_df.selectExpr("max(order_date)").first()
    filtered_df = orders_df.where(
        f"order_date <= '{max_date - timedelta(days=180)}' OR order_date = '{max_date}'"
    )
    full_risk, filtered_risk = (
        values(churn.predict_churn_risk(df).orderBy("customer_id"), "risk")
        for df in (orders_df, filtered_df)
    )
    assert full_risk == pytest.approx(filtered_risk, abs=1e-6)


def test_churn_risk_follows_recency_for_short_history(spark):
    orders_df = orders(
        spark,
        {"order_date": "2024-01-01"},
        {"order_date": "2024-06-29", "customer_id": "C2"},
    )
    assert values(churn.predict_churn_risk(orders_df)) == [("C1", 0, True, 0.0)]
    assert values(
        churn.predict_churn_risk(orders_df, backtest=False).orderBy("customer_id"),
        "risk",
    ) == [0.5, 0.0]


def best_kmeans_cost(points, k=5, n_init=30):
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(n_init):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centres = np.array(
                [
                    points[labels == c].mean(axis=0) if c in labels else centres[c]
                    for c in range(k)
                ]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


@pytest.mark.parametrize("data", ["generated", "awkward"])
def test_clusters_converge_to_near_optimal_cost(spark, folders, data):
    clusters_df = queries.customer_clusters(spark, folders[data])
    assert_matches_sql(clusters_df.drop("cluster"), folders[data], CUSTOMER_ACTIVITY)
    pdf = clusters_df.toArrow().to_pandas()
    points = np.log(
        np.c_[
            1 + pdf.recency_days,
            pdf.orders,
            1 + pdf.revenue.astype(float).clip(lower=0),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster) == set(range(5))
    centres = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.cluster]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.97
    assert assigned_distances.sum() <= 1.25 * best_kmeans_cost(points)


@pytest.mark.parametrize(
    "amounts",
    [["5", "5", "5"], ["1", "1", "9"], ["1", "1.01", "1.02", "1.03", "1.04", "9000"]],
)
def test_cluster_count_equals_distinct_points_up_to_k(spark, amounts):
    orders_df = orders(
        spark,
        *(
            {"customer_id": f"C{index}", "revenue": amount}
            for index, amount in enumerate(amounts)
        ),
    )
    pairs = set(values(clusters.cluster_customers(orders_df), "revenue", "cluster"))
    assert len(pairs) == len(set(amounts))
    assert len({cluster for _, cluster in pairs}) == min(5, len(set(amounts)))


def test_segment_imputation_beats_group_mode_baseline(spark, folders):
    orders_pdf = read_stored_orders(folders["generated"])
    orders_pdf["kind"] = list(
        zip(
            orders_pdf.category, orders_pdf.discount, orders_pdf.quantity.clip(upper=10)
        )
    )
    labelled_pdf = orders_pdf[orders_pdf.segment.notna()]
    train_pdf = labelled_pdf[labelled_pdf.months_ago >= 6]
    test_pdf = labelled_pdf[labelled_pdf.months_ago < 6]
    modes = {key: group.segment.mode()[0] for key, group in train_pdf.groupby("kind")}
    baseline_accuracy = np.mean(
        [
            modes.get(key, train_pdf.segment.mode()[0]) == actual
            for key, actual in zip(test_pdf.kind, test_pdf.segment)
        ]
    )
    imputed_pdf = (
        queries.segment_imputation(spark, folders["generated"]).toArrow().to_pandas()
    )
    assert sorted(imputed_pdf.order_id) == sorted(
        [*test_pdf.order_id, *orders_pdf[orders_pdf.segment.isna()].order_id]
    )
    assert set(imputed_pdf.predicted_segment) <= set(train_pdf.segment)
    eval_pdf = imputed_pdf[imputed_pdf.actual_segment.notna()]
    assert (
        eval_pdf.actual_segment == eval_pdf.predicted_segment
    ).mean() > baseline_accuracy


def test_segments_are_learned_from_training_orders_only(spark):
    test_row = {"order_date": "2024-09-01", "segment": "Home Office"}
    train_rows = [{"quantity": "1"}] * 3 + [
        {"quantity": "12", "segment": "Corporate"}
    ] * 2
    orders_df = orders(
        spark,
        *train_rows,
        {**test_row, "quantity": "50"},
        {"segment": None, "quantity": "7", "city": None},
    )
    assert values(segments.impute_segments(orders_df).orderBy("order_id")) == [
        ("K6", "Home Office", "Corporate"),
        ("K7", None, "Consumer"),
    ]
    assert values(segments.impute_segments(orders(spark, test_row))) == [
        ("K1", "Home Office", None)
    ]


@pytest.mark.parametrize("data", ["generated", "awkward"])
def test_recommendations_are_complete_exclude_purchases_and_beat_popularity_baseline(
    spark, folders, data
):
    orders_pdf = read_stored_orders(folders[data]).dropna(subset="customer_id")
    train_purchases = (
        orders_pdf[orders_pdf.days_ago >= 90]
        .groupby("customer_id")
        .product_name.agg(set)
    )
    test_purchases = set(
        orders_pdf[orders_pdf.days_ago < 90][
            ["customer_id", "product_name"]
        ].itertuples(index=False, name=None)
    )
    buyer_counts = Counter(name for purchased in train_purchases for name in purchased)
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    recs_pdf = (
        queries.product_recommendations(spark, folders[data])
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    recs_by_customer = dict(list(recs_pdf.groupby("customer_id")))
    assert recs_by_customer.keys() <= set(train_purchases.index)
    baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [name for name in best_sellers if name not in purchased][:10]
        baseline_hits += sum((customer, name) in test_purchases for name in baseline)
        recs = recs_by_customer.get(customer, recs_pdf[:0])
        assert list(recs.position) == list(range(1, len(baseline) + 1))
        assert (
            recs.product_name.is_unique
            and set(recs.product_name) <= buyer_counts.keys() - purchased
        )
        assert list(recs.bought_later) == [
            (customer, name) in test_purchases for name in recs.product_name
        ]
    if data == "generated":
        assert recs_pdf.bought_later.sum() > 1.2 * baseline_hits


def test_recommends_products_bought_by_similar_customers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_CHUNK", 2)
    other_purchases = [
        (f"C{i}", name) for i in range(8) for name in ("Pen", f"Own {i}", f"Other {i}")
    ]
    peer_purchases = [(f"P{i}", name) for i in range(7) for name in ("Tent", "Stove")]
    orders_df = orders(
        spark,
        *(
            {"customer_id": customer, "product_name": name}
            for customer, name in [*other_purchases, *peer_purchases, ("New", "Tent")]
        ),
    )
    recs_df = recommendations.recommend(orders_df, count=2, test_days=0).orderBy(
        "position"
    )
    assert values(recs_df.where("customer_id = 'New'"), "product_name") == [
        "Stove",
        "Pen",
    ]
    assert values(recs_df.where("customer_id = 'C0'"), "product_name")[0] == "Tent"


def test_finds_frequent_itemsets_in_large_baskets_without_broadcast(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(3)
    basket_items = [
        sorted(rng.sample(range(40), rng.choice([1, 3, 5, 35]))) for _ in range(16)
    ]
    rows = [
        {"customer_id": f"C{basket_id}", "product_name": f"{item:02}"}
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    counts = Counter(
        itemset
        for items in basket_items
        for size in (2, 3)
        for itemset in combinations(items, size)
    )
    actual = values(
        baskets.find_frequent_itemsets(orders(spark, *rows, *rows)),
        "product_1",
        "product_2",
        "product_3",
        "baskets",
    )
    assert {tuple(int(name) for name in row[:3] if name): row[3] for row in actual} == {
        itemset: count for itemset, count in counts.items() if count >= 3
    }


def test_pair_counts_are_independent_of_tile_size(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(2), sorted(rng.sample(range(12), rng.randrange(2, 7))))
        for _ in range(60)
    ]
    baskets_df = make_df(
        spark,
        {"prefix": "bigint", "text": "string"},
        ({"prefix": p, "text": str(items)} for p, items in rows),
    )
    pair_counts_df = baskets.count_pairs(
        baskets_df.selectExpr(
            "prefix", "from_json(text, 'array<bigint>') AS items"
        ).coalesce(1),
        tile=5,
    )
    assert {row[:3]: row[3] for row in values(pair_counts_df)} == Counter(
        (p, *pair) for p, items in rows for pair in combinations(items, 2)
    )


def test_product_names_match_catalog_unless_ambiguous_or_unlisted(spark):
    catalog_df = catalog(
        spark,
        "Caf\xe9 Table 146",
        "Desk Lamp 7, Grey",
        "Marker Red",
        "Marker Rod",
        "Rain Coat XL",
        "Mat",
        "MAT",
        "Stapler",
        "Notebook",
        "Gel Pen Blue 12",
        "Desk Lamp Pink",
        "Pine Shelf",
    )
    # The typos are synthetic test data.
    expected = {
        "Caf\xe9 Table 146": (1, "exact"),
        "CAFE\u0301  table\u200b 146": (1, "normalized"),
        "desk lamp 7 grey": (2, "normalized"),
        "Cafe Tabel 146": (1, "misspelt"),
        "DeskLamp 7, Grey": (2, "misspelt"),
        "Desk Lampp 7, Grey": (2, "misspelt"),
        "Cafe Table 148": (None, "unlisted"),
        "Rain Coat XS": (None, "unlisted"),
        "Marker Rid": (None, "ambiguous"),
        "MAT": (7, "exact"),
        "mat": (None, "ambiguous"),
        "Staplr": (8, "misspelt"),
        "Notebok": (9, "misspelt"),
        "Gel Pn Blue 12": (10, "misspelt"),
        "Gle Pen Bleu 12": (10, "misspelt"),
        "Desk Lamp Pine": (None, "unlisted"),
        "Hat": (None, "unlisted"),
        "hat ": (None, "unlisted"),
        "???": (None, "unlisted"),
        "!!!": (None, "unlisted"),
    }
    categories = {"Hat": "Office Supplies", "hat ": "Office Supplies"}
    orders_df = orders(
        spark,
        *(
            {"product_name": name, "category": categories.get(name, "Furniture")}
            for name in [*expected, "hat "]
        ),
    )
    names_df = product_names.consolidate_names(orders_df, catalog_df)
    assert {
        row.product_name: (row.product_id, row.match) for row in names_df.collect()
    } == expected
    totals = {
        row.canonical_name: (row.spellings, row.orders)
        for row in product_names.consolidated_totals(names_df).collect()
    }
    assert (totals["Caf\xe9 Table 146"], totals["hat "], totals["???"]) == (
        (3, 3),
        (2, 3),
        (1, 1),
    )


def test_name_matching_precision_and_recall_across_edit_types_with_similar_unlisted_products(
    spark, folders
):
    products_df = spark.read.parquet(f"{folders['generated']}/product_catalog.parquet")
    catalog_df = products_df.where("id % 5 != 0")
    rng = random.Random(5)
    expected = {}
    # The typos are synthetic; every fifth product is excluded from the catalog.
    for id, name, category in values(products_df, "id", "product_name", "category"):
        positions = [
            i for i in range(1, len(name) - 1) if name[i - 1 : i + 2].isalpha()
        ]
        for edit_type in range(4):
            i, letter = rng.choice(positions), rng.choice("abcdefghijklmnopqrstuvwxyz")
            edit = (
                name[i + 1],
                letter + name[i : i + 2],
                letter + name[i + 1],
                name[i + 1] + name[i],
            )[edit_type]
            expected[(name[:i] + edit + name[i + 2 :]).upper()] = (
                id if id % 5 else None,
                category,
            )
    orders_df = orders(
        spark,
        *(
            {"product_name": name, "category": category}
            for name, (_, category) in expected.items()
        ),
    )
    matches = values(
        product_names.consolidate_names(orders_df, catalog_df).where(
            "product_id IS NOT NULL"
        ),
        "product_name",
        "product_id",
    )
    true_positives = sum(expected[name][0] == id for name, id in matches)
    assert true_positives >= 0.995 * len(matches) and true_positives >= 0.98 * sum(
        id is not None for id, _ in expected.values()
    )


def test_name_matching_allows_multiple_typos_and_distinguishes_sizes_from_stop_words(
    spark,
):
    catalog_df = catalog(
        spark,
        "Acme Leather Office Chair",
        "Chest of Drawers 3",
        "Coat S Blue",
        "Coat M Blue",
    )
    # The typos are synthetic test data.
    expected = {
        "Acme Lether Ofice Chiar": 1,
        "Amce Leathr Officce Chiar": 1,
        "AcmeLeather Ofice Chair": 1,
        "Chest fo Drawrs 3": 2,
        "Coat L Blue": None,
        "Acne Leather Office Chair": None,
        "Acne Lether Office Chair": None,
        None: None,
    }
    names_df = product_names.consolidate_names(
        orders(spark, *({"product_name": name} for name in expected)), catalog_df
    )
    assert dict(values(names_df, "product_name", "product_id")) == expected


def test_name_matching_precision_and_recall_with_multiple_typos_and_similar_unlisted_brands(
    spark, folders
):
    products_df = spark.read.parquet(f"{folders['generated']}/product_catalog.parquet")
    rng = random.Random(6)
    samples = []

    def add_typo(word: str) -> str:
        i = rng.randrange(len(word) - 1)
        letter = rng.choice("abcdefghijklmnopqrstuvwxyz")
        edits = (
            word[i + 1],
            letter + word[i : i + 2],
            letter + word[i + 1],
            word[i + 1] + word[i],
        )
        return word[:i] + rng.choice(edits) + word[i + 2 :]

    # The typos are synthetic; every fourth product has an unlisted variant whose brand differs by one letter.
    for id, name, category in values(products_df, "id", "product_name", "category"):
        unlisted_name = name[:2] + ("q" if name[2] != "q" else "w") + name[3:]
        for true_id, true_name in [(id, name)] * 4 + [(None, unlisted_name)] * 6 * (
            id % 4 == 0
        ):
            words = [
                (
                    add_typo(word)
                    if word.isalpha()
                    and len(word) > 2
                    and rng.random() < (0.6 if index else 0.15)
                    else word
                )
                for index, word in enumerate(true_name.split(" "))
            ]
            samples.append((" ".join(words), category, true_id))
    orders_df = orders(
        spark,
        *(
            {"product_name": name, "category": category}
            for name, category, _ in samples
        ),
    )
    matches = dict(
        values(
            product_names.consolidate_names(orders_df, products_df),
            "product_name",
            "product_id",
        )
    )
    true_positives = sum(
        matches[name] == true_id for name, _, true_id in samples if true_id is not None
    )
    assert true_positives >= 0.99 * sum(
        matches[name] is not None for name, _, _ in samples
    )
    assert true_positives >= 0.98 * sum(
        true_id is not None for _, _, true_id in samples
    )


def test_phone_order_totals_match_source_table(spark, folders):
    phone_orders_df = spark.read.parquet(f"{folders['generated']}/phone_orders.parquet")
    names_df = queries.phone_order_products(spark, folders["generated"])
    expected_totals = values(phone_orders_df.selectExpr("count(*)", "sum(revenue)"))
    assert values(names_df.selectExpr("sum(orders)", "sum(revenue)")) == expected_totals
    assert values(names_df.where("product_name IS NULL"), "match") == ["unnamed"]
