"""Fuzzy matching of product names in orders to catalog products.

Names are matched exactly, then after normalizing case, accents, punctuation and whitespace, and finally allowing one
typo per word. Only out-of-vocabulary words are treated as typos, and the product must belong to a category that the
name was sold under. Model numbers and sizes must always match, because ``Desk 146`` and ``Desk 148`` are different
products. A brand spelling that is too frequent to be a random typo is treated as a different brand. Names that match
multiple products are left unmapped.
"""

import unicodedata
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import ORDER_COUNT, PROFIT, REVENUE
from tallyhouse.functions.sql import (
    aggregate,
    literal,
    full_match,
    union_by_name,
    with_sql_columns,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch, materialize

# Maps accented Latin letters to their ASCII base letters.
ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Invisible characters are combining accents and zero-width characters. Word separators exclude + and #.
INVISIBLE_CHAR_PATTERN = r"[\p{M}\p{Cf}]"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}+#]+"
NUMBER_PATTERN = r"\p{N}+"

# A word this short is either a size or a stop word; which one is inferred from the catalog.
SHORT_WORD_PATTERN = r"\p{L}{1,2}"

# The typo rate per order is a deliberately high estimate. Typos are distributed over character positions, four edit
# types and, if they introduce a new letter, the alphabet. A brand spelling is not treated as a typo if the
# probability of its order count is below MIN_TYPO_PROBABILITY.
SLIP_RATE, SLIP_KINDS, OTHER_LETTERS = 0.5, 4, 25
MIN_TYPO_PROBABILITY = 0.002


def normalize_name(name: str) -> str:
    """Build a SQL expression that lowercases a name, strips accents and collapses separators to single spaces."""
    unaccented = f"translate(lower({name}), {literal(''.join(ACCENT_MAP))}, {literal(''.join(ACCENT_MAP.values()))})"
    visible = f"regexp_replace({unaccented}, {literal(INVISIBLE_CHAR_PATTERN)}, '')"
    folded = f"IF(length({name}) = octet_length({name}), lower({name}), {visible})"
    return f"trim(regexp_replace({folded}, {literal(SEPARATOR_PATTERN)}, ' '))"


def _with_normalized_name(df: DataFrame) -> DataFrame:
    """Add the normalized name as ``plain``. Punctuation-only names keep their original value."""
    return with_sql_columns(
        with_sql_columns(df, plain=normalize_name("product_name")),
        plain="IF(plain = '', product_name, plain)",
    )


def consolidate_names(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product name in the orders with its ``product_id``, ``canonical_name``, ``match`` type and totals.

    ``match`` is ``exact``, ``normalized``, ``misspelt``, ``ambiguous``, ``unlisted`` or, for orders with a null
    name, ``unnamed``. The last three have no product. Variants of an unlisted name use its most frequently ordered
    spelling as their canonical name. The totals reconcile with the input orders.
    """
    name_totals = aggregate(
        orders,
        ["product_name"],
        orders=ORDER_COUNT,
        revenue=REVENUE,
        profit=PROFIT,
        categories="collect_set(category)",
    )
    products = catalog.selectExpr(
        "product_name", "category", "struct(id, product_name AS name) AS product"
    )
    order_names, catalog_names = run_concurrently(
        orders.sparkSession,
        *(
            partial(materialize, _with_normalized_name(df))
            for df in (name_totals, products)
        ),
    )
    with Scratch(orders.sparkSession) as scratch:
        resolved = materialize(_resolve_names(scratch, order_names, catalog_names))
    joined = lookup(order_names, resolved, ["plain"], "left").join(
        products, "product_name", "left"
    )
    return joined.selectExpr(
        "product_name",
        "coalesce(product.id, found.id) AS product_id",
        "coalesce(product.name, found.name, IF(match = 'unlisted', usual_name, product_name)) AS canonical_name",
        "IF(product IS NULL, coalesce(match, 'unnamed'), 'exact') AS match",
        "orders",
        "revenue",
        "profit",
    )


def consolidated_totals(names: DataFrame) -> DataFrame:
    """Roll up the per-spelling totals from ``consolidate_names`` to one row per product."""
    return aggregate(
        names,
        ["product_id", "canonical_name"],
        spellings="count(*)",
        orders="sum(orders)",
        revenue=REVENUE,
        profit=PROFIT,
    )


def _resolve_names(
    scratch: Scratch, order_names: DataFrame, catalog_names: DataFrame
) -> DataFrame:
    """Resolve each normalized name in the orders to its product (``found``), ``match`` type and ``usual_name``."""
    normalized_names = aggregate(
        order_names.filter("plain IS NOT NULL"),
        ["plain"],
        usual_name="min(struct(-orders, product_name)).product_name",
        categories="array_distinct(flatten(collect_set(categories)))",
        orders="sum(orders)",
    )
    # Comparing the min and max product per key detects ambiguous matches without a pairwise join.
    catalog_keys = aggregate(
        catalog_names, ["plain"], low="min(product)", high="max(product)"
    )
    unmatched = scratch.materialize(
        _with_match_keys(normalized_names.join(catalog_keys, "plain", "left_anti"))
    )
    candidates = scratch.materialize(
        _find_candidate_products(scratch, unmatched, _with_match_keys(catalog_names))
    )
    confirmed = _exclude_other_brands(
        candidates,
        normalized_names.join(catalog_keys, "plain").selectExpr(
            "low AS product", "orders"
        ),
    )
    fuzzy_matches = aggregate(
        confirmed, ["plain"], near_low="min(product)", near_high="max(product)"
    )
    return (
        normalized_names.join(catalog_keys, "plain", "left")
        .join(fuzzy_matches, "plain", "left")
        .selectExpr(
            "plain",
            "usual_name",
            "CASE WHEN low = high THEN low WHEN near_low = near_high THEN near_low END AS found",
            """CASE WHEN low = high THEN 'normalized' WHEN near_low = near_high THEN 'misspelt'
                WHEN coalesce(low, near_low) IS NULL THEN 'unlisted' ELSE 'ambiguous' END AS match""",
        )
    )


def _with_match_keys(names: DataFrame) -> DataFrame:
    """Add the join keys ``numbers`` (digit sequences, which must match) and ``unspaced`` (the name without spaces)."""
    return with_sql_columns(
        names,
        numbers=f"regexp_extract_all(plain, {literal(NUMBER_PATTERN)}, 0)",
        unspaced="replace(plain, ' ')",
    )


def _find_candidate_products(
    scratch: Scratch, unmatched: DataFrame, catalog_names: DataFrame
) -> DataFrame:
    """Find the products that match each name, ignoring spaces and allowing a spelling correction for each word.

    Products go into an inverted index keyed by numbers and word. Each name probes it with its most selective word,
    and each candidate is verified in a single pass over the name, so typo combinations are never enumerated.
    """
    products = catalog_names.selectExpr(
        "product",
        "category",
        "numbers",
        "unspaced AS meant",
        "split(plain, ' ') AS words",
    )
    inverted_index = scratch.materialize(
        with_sql_columns(products, option="explode(array_distinct(words))")
    )
    words = unmatched.selectExpr(
        "plain", "numbers", "posexplode(split(plain, ' ')) AS (position, word)"
    )
    unknown_words = (
        words.select("word")
        .distinct()
        .join(
            inverted_index.selectExpr("option AS word").distinct(), "word", "left_anti"
        )
    )
    corrections = scratch.materialize(
        _find_spelling_candidates(unknown_words, _build_spelling_vocabulary(products))
    )
    options_expr = "array_prepend(coalesce(options, array()), word)"
    word_options = with_sql_columns(
        lookup(words, corrections, ["word"], "left"), options=options_expr
    )

    index_counts = aggregate(inverted_index, ["numbers", "option"], products="count(*)")
    option_counts = with_sql_columns(word_options, option="explode(options)").join(
        index_counts, ["numbers", "option"]
    )
    blocking_keys = aggregate(
        aggregate(
            option_counts, ["plain", "position", "options"], products="sum(products)"
        ),
        ["plain"],
        rarest="min(struct(products, options)).options",
    )
    name_options = aggregate(
        word_options,
        ["plain"],
        readings="sort_array(collect_list(struct(position, options))).options",
    )
    probes = with_sql_columns(
        unmatched.join(blocking_keys, "plain").join(name_options, "plain"),
        option="explode(rarest)",
    )
    next_offsets = "transform(filter(ways, way -> startswith(substring(meant, at + 1), way)), way -> at + length(way))"
    end_offsets = f"aggregate(readings, array(0), (ends, ways) -> array_distinct(flatten(transform(ends, at -> {next_offsets}))))"
    typo_matches = probes.join(inverted_index, ["numbers", "option"]).filter(
        f"array_contains({end_offsets}, length(meant))"
    )
    spacing_matches = with_sql_columns(unmatched, meant="unspaced").join(
        products, ["numbers", "meant"]
    )
    candidates = union_by_name([typo_matches, spacing_matches]).filter(
        "array_contains(categories, category)"
    )
    order_brand = "substring_index(plain, ' ', 1)"
    catalog_brand = "words[0]"
    has_brand_typo = f"size(words) > 1 AND array_position(readings[0], {catalog_brand}) > 1 AND unspaced != meant"
    return candidates.selectExpr(
        "plain",
        "orders",
        "product",
        f"IF({has_brand_typo}, struct({order_brand} AS written, {catalog_brand} AS meant), NULL) AS brand",
    ).distinct()


def _exclude_other_brands(
    candidates: DataFrame, normalized_matches: DataFrame
) -> DataFrame:
    """Drop candidates whose brand spelling (the first word) is too frequent in the product's orders to be a typo."""
    totals = aggregate(
        union_by_name([candidates, normalized_matches]),
        ["product"],
        total="sum(orders)",
    )
    brand_counts = aggregate(
        candidates.filter("brand IS NOT NULL"), ["product", "brand"], n="sum(orders)"
    ).join(totals, "product")
    has_new_letter = (
        "size(array_except(split(brand.written, ''), split(brand.meant, ''))) > 0"
    )
    num_possible_typos = f"{SLIP_KINDS} * length(product.name) * IF({has_new_letter}, {OTHER_LETTERS}, 1)"
    expected_count = f"total * {SLIP_RATE}D / ({num_possible_typos})"
    # Given that a typo occurs at all, the probability that it occurs n times is at most expected_count^(n - 1) / n!.
    log_probability = (
        f"(n - 1) * ln({expected_count}) - (n * ln(n) - n + ln(2 * pi() * n) / 2)"
    )
    return candidates.join(
        brand_counts.filter(f"{log_probability} < ln({MIN_TYPO_PROBABILITY})"),
        ["product", "brand"],
        "left_anti",
    )


def _build_spelling_vocabulary(products: DataFrame) -> DataFrame:
    """Return the alphabetic catalog words to use as corrections, excluding short words that distinguish products.

    A short word is distinguishing if it ends a name, as sizes do, or is the only difference between two names.
    """
    word_positions = products.selectExpr(
        "words", "posexplode(words) AS (at, meant)"
    ).filter(full_match("meant", r"\p{L}+"))
    short_words = with_sql_columns(
        word_positions.filter(full_match("meant", SHORT_WORD_PATTERN)),
        rest="transform(words, (word, place) -> IF(place = at, '', word))",
    )
    is_distinguishing = "size(rivals) > 1 OR element_at(rest, -1) = ''"
    distinguishing_words = aggregate(
        short_words, ["rest"], rivals="collect_set(meant)"
    ).filter(is_distinguishing)
    return word_positions.select("meant").subtract(
        distinguishing_words.selectExpr("explode(rivals)")
    )


def _find_spelling_candidates(
    unknown_words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the ``options`` for each unknown ``word``: the catalog words at Damerau-Levenshtein distance 1.

    Words are joined on keys with at most one letter deleted (symmetric delete), then verified by edit distance.
    """

    def explode_deletion_keys(words: DataFrame, column: str) -> DataFrame:
        deletions = f"transform(sequence(0, length({column})), gap -> left({column}, gap) || substring({column}, gap + 2))"
        return words.selectExpr(column, f"explode(array_distinct({deletions})) AS key")

    pairs = explode_deletion_keys(
        unknown_words.filter(full_match("word", r"\p{L}+")), "word"
    ).join(explode_deletion_keys(vocabulary, "meant"), "key")
    is_transposition = "exists(sequence(1, length(word)), at -> meant = overlay(word, reverse(substring(word, at, 2)), at))"
    return aggregate(
        pairs.filter(f"levenshtein(word, meant) = 1 OR {is_transposition}"),
        ["word"],
        options="collect_set(meant)",
    )
