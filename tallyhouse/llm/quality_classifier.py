"""Learn a document quality score from pairwise preferences and threshold it at a quantile of the corpus scores.

The Bradley-Terry model prefers one document to another with probability ``sigmoid(s1 - s2)``. The score ``s`` is
linear in features derived only from the text, so it is fitted with logistic loss on pairwise feature differences.
Labelled data rarely includes well-formatted gibberish, so scrambled copies of good documents are added as
synthetic negatives.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    wrap_rows,
    column,
    unwrap_rows,
    encode_utf8,
)
from tallyhouse.sources.scratch import materialize

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" ",
    b"\n",
    b"\t\v\f\r",
    b".",
    b",;:",
    b"!?",
    b"#*$%&",
    b"|",
    b"<>{}[]=/\\_^~`@+",
    b"\"'()-",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
# Number of hashed byte-bigram features. Bigram frequencies distinguish natural language from noise.
N_BIGRAM_FEATURES = 256
_BIGRAM_TO_FEATURE = (
    (np.arange(1 << 16, dtype=np.uint32) * np.uint32(0x9E3779B1)) >> 24
).astype(np.uint8)
N_FEATURES = len(BYTE_CLASSES) + 8 + N_BIGRAM_FEATURES
# Training features are collected to the driver in half precision.
PACKED_FEATURE_DTYPE = np.dtype("<f2")

# Replacement alphabets for scrambling, and the sampling rate (one in N) of good documents that get a scrambled copy.
SCRAMBLING_ALPHABETS = (BYTE_CLASSES[0], BYTE_CLASSES[0], BYTE_CLASSES[2])
SCRAMBLED_ONE_IN = 2

# Non-bigram features get spline knots at these quantiles, so both low and high values can be penalised.
KNOT_QUANTILES = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9)
TEXTS_AT_ONCE, PAIRS_AT_ONCE = 512, 2048
# Binning for the strength histogram. Outliers are clamped to the outermost bins to bound its size.
BIN_WIDTH, OUTERMOST_BIN = 0.01, 10_000


def extract_text_features(text: bytes) -> np.ndarray:
    """Extract byte-class, word count, word and line length, repetition and bigram features from the full text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    data = np.frombuffer(text, np.uint8).astype(np.intp)
    class_freqs = (
        np.bincount(data, minlength=256) @ _BYTE_CLASS_MATRIX / max(len(text), 1)
    )
    bigram_freqs = np.bincount(
        _BIGRAM_TO_FEATURE[data[:-1] << 8 | data[1:]], minlength=N_BIGRAM_FEATURES
    ) / max(len(text), 1)
    trigrams = set(zip(words, words[1:], words[2:]))
    text_stats = (
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / n_words),
        math.log1p(n_words / n_lines),
        1 - len(set(words)) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - len(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.rstrip()[-1] in b".!?" for line in lines) / n_lines,
    )
    return np.concatenate(
        (np.sqrt(class_freqs), text_stats, np.sqrt(bigram_freqs * N_BIGRAM_FEATURES))
    )


def scramble_text(text: bytes) -> bytes:
    """Replace lower-case letters with random letters or digits, preserving the structure of the text."""
    rng = np.random.default_rng(zlib.crc32(text))
    data = np.frombuffer(text, np.uint8)
    alphabet = np.frombuffer(
        SCRAMBLING_ALPHABETS[rng.integers(len(SCRAMBLING_ALPHABETS))], np.uint8
    )
    return np.where(
        _BYTE_CLASS_MATRIX[data, 0] > 0, rng.choice(alphabet, len(data)), data
    ).tobytes()


@dataclass(frozen=True)
class Ranker:
    """An additive scoring model that is piecewise linear in features with knots and linear in the rest."""

    knots: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Expand spline features into one hinge term per knot, scaled by ``spreads``, and append the linear ones."""
        spline_features, linear_features = np.hsplit(features, [len(self.knots)])
        hinges = np.maximum(
            spline_features[:, :, None] - self.knots.astype(features.dtype), 0
        )
        hinges /= self.spreads[:, None]
        return np.hstack(
            (hinges.reshape(len(features), self.knots.size), linear_features)
        )

    def strength(self, text_column: str) -> Column:
        """Compute the Bradley-Terry score of a text column, treating null as empty."""

        @F.arrow_udf("double")
        def quality_strength(texts: pa.Array) -> pa.Array:
            batches = (
                _build_feature_matrix(texts[i : i + TEXTS_AT_ONCE])
                for i in range(0, len(texts), TEXTS_AT_ONCE)
            )
            return pa.array(
                np.concatenate(
                    [
                        np.einsum("ij,j->i", self.basis(batch), self.weights)
                        for batch in batches
                    ]
                )
            )

        return quality_strength(encode_utf8(text_column))


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranker with its rejection rate, strength threshold and materialized corpus strengths."""

    ranker: Ranker
    reject_share: float
    cut: float
    score_at_cut: float
    strengths: DataFrame

    def apply(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` in [0, 1], equal to ``score_at_cut`` at the threshold, and ``kept`` (true at or above it).

        Every row is scored without a shuffle. Null text is treated as empty, and identical texts get the same
        score. A very long text needs roughly 50 times its size in memory. Existing columns with the same names
        are overwritten.
        """
        return self._judged(wrap_rows(docs, strength=self.ranker.strength(text_column)))

    def corpus(self) -> DataFrame:
        """Return the fitted corpus's ``kept_columns`` with ``score`` and ``kept``, reusing the stored strengths."""
        return self._judged(self.strengths)

    def _judged(self, strengths: DataFrame) -> DataFrame:
        score = 1 / (
            1 + (1 / self.score_at_cut - 1) * F.exp(self.cut - F.col("strength"))
        )
        return unwrap_rows(
            strengths, {"score": score, "kept": score >= self.score_at_cut}
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    score_at_cut: float = 0.3,
    rows_per_class: int = 10_000,
    n_pairs: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    kept_columns: Sequence[str] = (),
) -> QualityModel:
    """Train a ranker to prefer documents labelled 1 to those labelled 0, then select a threshold on all ``docs``.

    The ranker is fitted on ``n_pairs`` pairs drawn from at most ``rows_per_class`` documents per label, sampled
    by id hash. The threshold is the ``reject_share`` quantile of all document scores. If that is omitted, it
    minimises the misclassification cost over all labelled documents, where a false positive costs
    ``score_at_cut`` and a false negative ``1 - score_at_cut``. Documents tied at the threshold are kept.

    Labels are ignored if they are not 0 or 1, conflict, or have no id or matching document. If either class is
    then empty, including when the input is empty, all texts get the same score and are kept. Each document is
    scored once and stored with its ``kept_columns``, which default to its id.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    raw_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    deduplicated = aggregate(
        raw_labels.filter("label IN (0, 1)"),
        ["id"],
        label="IF(min(label) = max(label), min(label), NULL)",
    )
    valid_labels = deduplicated.filter("label IS NOT NULL")
    features, is_good, is_scrambled = _sample_training_data(
        texts, valid_labels, rows_per_class
    )
    has_both_classes = is_good.any() and not is_good.all()
    if has_both_classes:
        rng = np.random.default_rng(0)
        is_positive = is_good & ~is_scrambled
        winners, losers = (
            rng.choice(np.flatnonzero(mask), n_pairs)
            for mask in (is_positive, ~is_positive)
        )
        ranker = fit_ranker(features, winners, losers)
    else:
        ranker = Ranker(np.zeros((0, 1)), np.ones(0), np.zeros(N_FEATURES))

    row = F.struct(*map(column, kept_columns or [id_column]))
    scored = docs.select(row, column(id_column), ranker.strength(text_column)).toDF(
        "row", "id", "strength"
    )
    strengths = materialize(scored, LARGE_ROW_WRITE_OPTIONS)
    if not has_both_classes:
        return QualityModel(ranker, 0.0, -1.0, score_at_cut, strengths)
    scrambled_strengths = pa.table(
        {"strength": ranker.basis(features[is_scrambled]) @ ranker.weights}
    )
    labelled = (
        aggregate(strengths, ["id", "strength"], docs="count(*)")
        .join(valid_labels, "id", "left")
        .unionByName(
            docs.sparkSession.createDataFrame(scrambled_strengths).selectExpr(
                "strength", "0L AS docs", "0 AS label"
            ),
            True,
        )
    )
    binned = with_sql_columns(
        labelled,
        bin=f"least(greatest(floor(strength / {BIN_WIDTH}), -{OUTERMOST_BIN}), {OUTERMOST_BIN})",
    )
    histogram = aggregate(
        binned,
        ["bin"],
        docs="sum(docs)",
        good="count_if(label = 1)",
        bad="count_if(label = 0)",
    )
    rejection_rate, threshold = _find_quantile_threshold(
        histogram.toArrow().sort_by("bin"), reject_share, score_at_cut
    )
    return QualityModel(ranker, rejection_rate, threshold, score_at_cut, strengths)


def fit_ranker(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on pairs of ``features`` rows, minimising L2-regularised mean logistic loss by Newton's method.

    The loss and gradient are exact. The Hessian only guides the step, so it is approximated from low-margin pairs.
    """
    spline_features = features[:, : N_FEATURES - N_BIGRAM_FEATURES]
    knots = np.quantile(spline_features, KNOT_QUANTILES, axis=0).T
    scales = np.maximum(spline_features.std(axis=0), 0.01)
    basis = Ranker(knots, scales, np.zeros(0)).basis(features)
    weights = np.zeros(basis.shape[1])

    def compute_margins(trial_weights: np.ndarray) -> np.ndarray:
        strengths = np.einsum("ij,j->i", basis, trial_weights)
        return strengths[winners] - strengths[losers]

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(trial_weights)).mean()
            + l2_penalty / 2 * trial_weights @ trial_weights
        )

    for _ in range(50):
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        residuals = np.bincount(winners, error_probs, len(basis)) - np.bincount(
            losers, error_probs, len(basis)
        )
        gradient = l2_penalty * weights - np.einsum("i,ij->j", residuals, basis) / len(
            error_probs
        )
        variances = error_probs * (1 - error_probs)
        hessian = l2_penalty * np.eye(len(weights))
        active_pairs = np.flatnonzero(variances >= variances.mean() / 100)
        for batch in np.array_split(
            active_pairs, len(active_pairs) // PAIRS_AT_ONCE + 1
        ):
            scaled_diffs = np.float32(
                (basis[winners[batch]] - basis[losers[batch]])
                * np.sqrt(variances[batch, None] / len(error_probs))
            )
            hessian += scaled_diffs.T @ scaled_diffs
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return Ranker(knots, scales, weights)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[np.ndarray, ...]:
    """Return features for sampled documents and scrambled copies, with masks for label 1 and for the copies."""
    matched_labels = labels.join(texts.select("id").distinct(), "id")
    negatives, positives = (
        matched_labels.filter(f"label = {label}")
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    should_scramble = f"label = 1 AND pmod(hash(id), {SCRAMBLED_ONE_IN}) = 0"
    augmented = texts.join(F.broadcast(negatives.union(positives)), "id").selectExpr(
        "*",
        f"explode(IF({should_scramble}, array(false, true), array(false))) AS is_copy",
    )
    sample = aggregate(
        augmented.withColumn("packed", _extract_packed_features()),
        ["id", "is_copy", "label"],
        packed="min(packed)",
    )
    sample = sample.toArrow().sort_by([("id", "ascending"), ("is_copy", "ascending")])
    features = np.frombuffer(
        b"".join(sample["packed"].to_pylist()), PACKED_FEATURE_DTYPE
    ).reshape(-1, N_FEATURES)
    return (
        features.astype(np.float32),
        sample["label"].to_numpy() == 1,
        np.asarray(sample["is_copy"], bool),
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts]).reshape(
        len(texts), N_FEATURES
    )


def _extract_packed_features() -> Column:
    """Extract the features of ``text`` as packed bytes, scrambling the text first where ``is_copy`` is true."""

    @F.arrow_udf("binary")
    def quality_features(texts: pa.Array, is_copy: pa.Array) -> pa.Array:
        examples = (
            scramble_text(text.as_py()) if flag.as_py() else text.as_py()
            for text, flag in zip(texts, is_copy)
        )
        return pa.array(
            [
                extract_text_features(text).astype(PACKED_FEATURE_DTYPE).tobytes()
                for text in examples
            ],
            pa.binary(),
        )

    return quality_features(encode_utf8("text"), "is_copy")


def _find_quantile_threshold(
    histogram: pa.Table, reject_share: float | None, score_at_cut: float
) -> tuple[float, float]:
    """Return the corpus rejection rate and the selected threshold, which falls between histogram bins."""
    bins = histogram["bin"].to_numpy()
    cumulative = {
        name: np.concatenate(([0], np.cumsum(histogram[name].to_numpy())))
        for name in ("docs", "good", "bad")
    }
    rejection_rates = cumulative["docs"] / cumulative["docs"][-1]
    thresholds = (
        np.concatenate(([bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]))
        * BIN_WIDTH
    )
    if reject_share is not None:
        best_idx = np.searchsorted(rejection_rates, reject_share, side="right") - 1
    else:
        cost = (1 - score_at_cut) * cumulative["good"] - score_at_cut * cumulative[
            "bad"
        ]
        min_cost_idx = np.flatnonzero(np.isclose(cost, cost.min(), rtol=0, atol=1e-6))
        best_idx = min_cost_idx[
            np.abs(
                thresholds[min_cost_idx] - thresholds[min_cost_idx[[0, -1]]].mean()
            ).argmin()
        ]
    return float(rejection_rates[best_idx]), float(thresholds[best_idx])
