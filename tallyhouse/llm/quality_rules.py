"""Heuristic quality rules, applied as a cascade that short-circuits on the first failure.

Each rule's cost and rejection rate are profiled on a sample, and rules run in descending order of rejections per
unit cost. The order affects runtime and which failure is reported, but never whether a text is kept. Everything
is Spark SQL, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal, union_by_name
from tallyhouse.llm.frames import WORD_PATTERN, wrap_rows, column, unwrap_rows
from tallyhouse.sources.scratch import Scratch


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once; an alias may be inlined at each use in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_chars(char_class: str) -> str:
    """Build SQL that counts the code points in ``text`` matching a regex character class."""
    return f"(length(text) - length(regexp_replace(text, {literal(char_class + '+')}, '')))"


_WORDS = f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)"
_LINES = f"filter(split(text, {literal(chr(10))}), line -> line RLIKE {literal(WORD_PATTERN)})"
_TRIGRAM = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
_TRIGRAM_WINDOWS = (
    f"transform(sequence(0, size(words) - 3), i -> struct({_TRIGRAM} AS gram, i))"
)
_REPEATED_TRIGRAMS = "filter(windows, (w, at) -> w.gram = get(windows, at - 1).gram OR w.gram = get(windows, at + 1).gram)"
_REPEATED_WORD_COUNT = f"size(array_distinct(flatten(transform({_REPEATED_TRIGRAMS}, w -> array(w.i, w.i + 1, w.i + 2)))))"

# Metrics available to rules, as SQL expressions over a non-null ``text`` column.
MEASURES = {
    "n_words": f"size({_WORDS})",
    "word_chars": f"length(translate(text, {literal(' \t\n\v\f\r')}, ''))",
    "n_symbols": _count_chars("[#*$%&|<>]"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _let("lines", _LINES, "size(lines) - size(array_distinct(lines))"),
    # Words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent.
    "n_repeat_words": _let(
        "words",
        _WORDS,
        f"IF(size(words) < 4, 0, {_let('windows', f'sort_array({_TRIGRAM_WINDOWS})', _REPEATED_WORD_COUNT)})",
    ),
    "n_lines": f"size({_LINES})",
    "n_capitals": _count_chars(r"\p{Lu}"),
    "n_digits": _count_chars("[0-9]"),
}

# Each rule is a SQL predicate that is true for rejected texts. It can use ``text`` and ``{measure}`` placeholders.
BASE_RULES = {
    "too_short": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
}
RULES = {
    **BASE_RULES,
    "odd_word_length": "{word_chars} NOT BETWEEN 2 * {n_words} AND 15 * {n_words}",
    "symbols": "100 * {n_symbols} > 25 * {n_words}",
    "repeated_lines": "{n_dup_lines} >= 5 AND 100 * {n_dup_lines} > 50 * {n_lines}",
    "capitals": "100 * {n_capitals} > 50 * {word_chars}",
    "digits": "100 * {n_digits} > 50 * {word_chars}",
}

_NANO_TIME = "bigint(reflect('java.lang.System', 'nanoTime'))"


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per row, measured on a sample."""

    name: str
    rejection: float
    nanoseconds: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add the requested ``measures``, the first ``failed_rule`` (null if all pass) and a ``kept`` flag.

    Requested measures are computed for every row and reused by the rules. Other measures are computed lazily,
    only for rows that reach a rule needing them. Rule order is tuned on about ``sample_rows`` rows, then every
    row is evaluated.

    Null text is treated as empty and so fails ``too_short``. A rule that evaluates to null counts as a pass.
    Duplicate rows get the same result, existing columns with the same names are overwritten, and empty input
    gives empty output. Very long texts are not truncated; their trigrams are sorted in a single task's heap.
    """
    texts = wrap_rows(docs, text=F.coalesce(column(text_column), F.lit("")))
    measure_exprs = {
        name: name if name in measures else f"bigint({sql})"
        for name, sql in MEASURES.items()
    }
    predicates = {
        name: f"({rule.format_map(measure_exprs)})" for name, rule in rules.items()
    }
    output_exprs = [f"bigint({MEASURES[name]}) AS {name}" for name in measures]
    sample = texts.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    rule_order = order_rules_by_efficiency(
        estimate_rules(sample.selectExpr("text", *output_exprs), predicates)
    )
    cascade = (
        "CASE "
        + " ".join(
            f"WHEN {predicates[name]} THEN {literal(name)}" for name in rule_order
        )
        + " END"
    )
    # The generator blocks pushdown of filters on the result, which would otherwise recompute the measures.
    evaluated = texts.selectExpr("row", "text", *output_exprs).selectExpr(
        "*", f"explode(array({cascade})) AS failed_rule"
    )
    new_columns = {name: F.col(name) for name in (*measures, "failed_rule")}
    return unwrap_rows(
        evaluated, {**new_columns, "kept": F.col("failed_rule").isNull()}
    )


def estimate_rules(
    sample: DataFrame, predicates: Mapping[str, str]
) -> list[RuleEstimate]:
    """Profile every predicate on every sample row. Timing is per row, so it excludes job overhead."""
    with Scratch(sample.sparkSession) as scratch:
        materialized = scratch.materialize(sample)
        trials = union_by_name(
            materialized.selectExpr(
                f"{literal(name)} AS name",
                f"inline(transform(array({_NANO_TIME}), began -> struct({predicate} AS rejected, {_NANO_TIME} - began AS spent)))",
            )
            for name, predicate in predicates.items()
        )
        stats = aggregate(
            trials,
            ["name"],
            rejection="count_if(rejected) / count(*)",
            nanoseconds="avg(spent)",
        )
        estimates = {row.name: RuleEstimate(*row) for row in stats.collect()}
    return [estimates.get(name, RuleEstimate(name, 0.0, 0.0)) for name in predicates]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Return rule names by descending rejection rate per unit cost, the optimal order for independent rules."""
    ranked = sorted(
        estimates,
        key=lambda rule: (
            -rule.rejection / max(rule.nanoseconds, 1.0),
            rule.nanoseconds,
        ),
    )
    return [rule.name for rule in ranked]
