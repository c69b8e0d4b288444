"""License detection by hashing normalized text, ignoring differences that do not affect meaning.

Documents and known licenses are normalized with the same expressions and equi-joined on their SHA-256 digests.
Candidates are the full text and every span of whole lines with the same prefix and length as a known license.
"""

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal, union_by_name
from tallyhouse.llm.frames import column
from tallyhouse.llm.license_texts import LONG_LICENSES, iter_license_variants
from tallyhouse.operators.joins import fits_broadcast, lookup
from tallyhouse.sources.datasets import create_local_dataframe
from tallyhouse.sources.scratch import materialize

# A normalized license text is identified by its first ``PREFIX_BYTES`` bytes, its size in bytes and its SHA-256.
PREFIX_BYTES = 8
DIGEST_TYPES = {
    "license_id": "string",
    "opening": "binary",
    "size": "int",
    "digest": "string",
}

# Spelling variants mapped to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Phrases may span a line break, so they are replaced after whitespace is removed.
EQUIVALENT_PHRASES = {"copyright owner": "copyright holder"}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_PREFIX = r"(?:copyright[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\)[ \t]*\d{4})"
_RIGHTS_RESERVED = "all rights reserved"
# A copyright statement extends to the end of its sentence. A period does not end the sentence inside a word, after
# an initial or title, or before an address or another copyright holder.
_NON_TERMINAL_PERIOD = r"\.(?![ \t])|(?<=\b(?:\p{L}|co|dr|jr|mr|mrs|ms|prof|sr))\.|\.(?=[ \t]++(?:[<(]|and\b|or\b|http))"
_COPYRIGHT = (
    rf"{_COPYRIGHT_PREFIX}(?:(?!{_RIGHTS_RESERVED})[^.;\n]|{_NON_TERMINAL_PERIOD})*+"
)
_RIGHTS_RESERVED_SUFFIX = rf"{_LINE_PREFIX}\n?{_LINE_PREFIX}{_RIGHTS_RESERVED}"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)][ \t]"
_LINE_NOISE = literal(
    rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT}(?:{_RIGHTS_RESERVED_SUFFIX})?|{_LIST_NUMBER})"
)
_RIGHTS_RESERVED_LINE = literal(
    rf"(?md)^{_LINE_PREFIX}{_COPYRIGHT}{_RIGHTS_RESERVED_SUFFIX}"
)
_PUNCTUATION = literal(r"[^a-z0-9\n\p{L}\p{N}]+")


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in license catalog. Use ``compute_license_digests`` to build rows for additional licenses."""
    variants_df = create_local_dataframe(
        spark, {"license_id": "string", "text": "string"}, list(iter_license_variants())
    )
    return union_by_name(
        [
            compute_license_digests(variants_df),
            create_local_dataframe(spark, DIGEST_TYPES, LONG_LICENSES),
        ]
    )


def compute_license_digests(texts_df: DataFrame) -> DataFrame:
    """Compute the ``DIGEST_TYPES`` columns from ``license_id`` and ``text``, dropping blank texts and null ids."""
    normalized_df = texts_df.selectExpr(
        "license_id", f"binary(replace({_normalize_lines('text')}, '\n')) AS canonical"
    )
    return normalized_df.filter(
        "length(canonical) > 0 AND license_id IS NOT NULL"
    ).selectExpr(
        "license_id",
        f"substring(canonical, 1, {PREFIX_BYTES}) AS opening",
        "length(canonical) AS size",
        "sha2(canonical, 256) AS digest",
    )


def scan_licenses(
    docs_df: DataFrame,
    licenses_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return, per document id, the ``license_id`` matching its full text (or null) and all ``licenses`` found in it.

    ``licenses`` is a sorted array that also includes matches on spans of whole lines, such as source file headers.
    Matching ignores case, whitespace, punctuation, list numbers, copyright statements and spelling variants. Any other
    difference prevents a match, including terms that follow a copyright statement on the same line. A copyright
    statement with "all rights reserved" is reported as that notice only if the document has no license. If several
    license ids share a digest, the smallest is reported.

    Null or empty text has no license, and runtime is linear in text length. Rows with the same id, including null, are
    treated as one document. Other columns are ignored; empty input returns no rows.
    """
    catalog_df = materialize(
        aggregate(
            licenses_df, ["digest", "opening", "size"], license_id="min(license_id)"
        )
    )
    texts_df = docs_df.select(
        column(id_column).alias("id"),
        F.coalesce(column(text_column), F.lit("")).alias("text"),
    )
    has_rights_notice = f"contains(lower(text), '{_RIGHTS_RESERVED}') AND lower(text) RLIKE {_RIGHTS_RESERVED_LINE}"
    normalized_df = texts_df.selectExpr(
        "id",
        f"binary({_normalize_lines('text')}) AS lines",
        f"{has_rights_notice} AS reserves",
    )
    rights_notice_digest = (
        f"IF(reserves, sha2(replace('{_RIGHTS_RESERVED}', ' '), 256), '')"
    )
    digests_df = normalized_df.select(
        "id", "reserves", _hash_candidate_spans(catalog_df).alias("runs")
    ).selectExpr(
        "id",
        f"posexplode(array_prepend(runs, {rights_notice_digest})) AS (position, digest)",
    )
    is_rights_notice = "position = 0"
    is_full_text = "position = 1"
    joined_df = lookup(
        digests_df, catalog_df.select("digest", "license_id"), ["digest"], "left"
    )
    license_ids_expr = f"collect_set(license_id) FILTER (WHERE NOT {is_rights_notice})"
    result_df = aggregate(
        joined_df.filter(f"{is_full_text} OR license_id IS NOT NULL"),
        ["id"],
        license_id=f"min(license_id) FILTER (WHERE {is_full_text})",
        licenses=f"sort_array(IF(size({license_ids_expr}) > 0, {license_ids_expr}, collect_set(license_id)))",
    )
    return result_df.withColumnRenamed("id", id_column)


def _hash_candidate_spans(catalog_df: DataFrame) -> Column:
    """Return the digest of the full normalized text in ``lines``, followed by the digests of candidate line spans.

    If the catalog is too large to broadcast, prefixes are omitted and candidates are selected by size alone.
    """
    prefix_bytes = PREFIX_BYTES if fits_broadcast(catalog_df) else 0
    sizes_df = catalog_df.selectExpr(
        f"substring(opening, 1, {prefix_bytes}) AS opening", "size"
    )
    sizes_df = aggregate(sizes_df, ["opening"], sizes="collect_set(size)")
    sizes_by_prefix = catalog_df.sparkSession.sparkContext.broadcast(
        {bytes(row.opening): row.sizes for row in sizes_df.collect()}
    )
    prefix_lengths = {len(prefix) for prefix in sizes_by_prefix.value}

    def iter_spans(lines: bytes) -> Iterator[bytes]:
        text = lines.replace(b"\n", b"")
        line_offsets = set(accumulate(map(len, lines.split(b"\n")), initial=0))
        yield text
        for start in line_offsets:
            for prefix_length in prefix_lengths:
                sizes = sizes_by_prefix.value.get(
                    text[start : start + prefix_length], ()
                )
                yield from (
                    text[start : start + size]
                    for size in sizes
                    if start + size in line_offsets
                )

    @F.arrow_udf("array<string>")
    def hash_spans(texts: pa.Array) -> pa.Array:
        digests = [
            [hashlib.sha256(span).hexdigest() for span in iter_spans(lines.as_py())]
            for lines in texts
        ]
        return pa.array(digests, pa.list_(pa.string()))

    return hash_spans("lines")


def _normalize_lines(text_expr: str) -> str:
    """Build a SQL expression that normalizes text to lowercase letters, digits and newlines."""
    spelling_expr = _replace_all(
        f"regexp_replace(lower({text_expr}), {_LINE_NOISE}, '')", EQUIVALENT_WORDS
    )
    lines_expr = f"regexp_replace({spelling_expr}, {_PUNCTUATION}, '')"
    return reduce(
        lambda sql, sep: _replace_all(
            sql, _replace_phrase_spaces(EQUIVALENT_PHRASES, sep)
        ),
        ("", "\n"),
        lines_expr,
    )


def _replace_phrase_spaces(phrases: Mapping[str, str], sep: str) -> dict[str, str]:
    return {
        phrase.replace(" ", sep): canonical.replace(" ", sep)
        for phrase, canonical in phrases.items()
    }


def _replace_all(text_expr: str, replacements: Mapping[str, str]) -> str:
    return reduce(
        lambda sql, pair: f"replace({sql}, {literal(pair[0])}, {literal(pair[1])})",
        replacements.items(),
        text_expr,
    )
