"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) for each pair of classes.
An SVM that only separates two related languages can focus on the features that distinguish them. The features
are hashed byte n-grams of the whole text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)
from pyspark.sql.window import Window

from pitchflow.llm.arrays import to_list_array, counts_to_offsets, flatten_lists
from pitchflow.llm.tasks import with_computed_columns

UNDETERMINED = "und"
SAMPLE_SIZE = 1_000
MIN_SCORE = 0.4

# ISO 639-1 codes by family or branch. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_MAX_LANGUAGES = 100
_FEATURE_BITS = 14
_LONGEST_NGRAM = 4
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SVM_C = 1.0
_MAX_EPOCHS = 40
_TOLERANCE = 0.05
_SCORE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one SVMs for the classes in `names`. `weights` has one column per pair, in `combinations` order."""

    names: tuple[str, ...]
    weights: np.ndarray

    def play(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins: dict[str, list[float]] = {name: [] for name in self.names}
        decisions = (values @ self.weights.take(indices, axis=0)).tolist()
        for (first, second), margin in zip(
            combinations(self.names, 2), decisions, strict=True
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        predicted = max(
            self.names,
            key=lambda name: (
                sum(margin > 0 for margin in margins[name]),
                min(margins[name]),
            ),
        )
        return predicted, float(
            1 / (1 + np.exp(-_SCORE_SLOPE * min(margins[predicted])))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str | None, str, float]:
        """Return the predicted family, language and a combined confidence from 0 to 1."""
        family, language, family_score, language_score = self.play(text)
        return family, language, family_score * language_score

    def play(self, text: str | None) -> tuple[str | None, str, float, float]:
        """Return the predicted family, language and each stage's confidence. A single-class stage scores 1."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return None, UNDETERMINED, 0.0, 0.0
        features = ngram_features(text)
        family, family_score = self.families.play(*features)
        language, language_score = self.languages[family].play(*features)
        return family, language, family_score, language_score


def train(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, fitting each SVM in its own task.

    Each SVM uses at most `sample_size` distinct texts per class, sampled by hash and, for a family, evenly
    across its languages. Duplicate rows therefore count once. Rows with no label or no letters are ignored;
    if no rows remain, the model predicts undetermined for every text.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    )
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"more than {_MAX_LANGUAGES} different labels")

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    members: dict[str, list[str]] = {}
    for language in sorted(text_counts):
        members.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    class_pairs = [
        (members[first], members[second]) for first, second in combinations(members, 2)
    ]
    class_pairs += [
        ([first], [second])
        for langs in members.values()
        for first, second in combinations(langs, 2)
    ]

    svm_weights = iter(
        _fit_pairwise_svms(
            _sample_per_language(labelled, text_counts, sample_size),
            class_pairs,
            sample_size,
        )
        if class_pairs
        else []
    )

    def build_classifier(names: Sequence[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in combinations(names, 2)]
        return OneVsOneClassifier(tuple(names), np.array(weights, np.float32).T.copy())

    return LanguageModel(
        build_classifier(list(members)),
        {name: build_classifier(langs) for name, langs in members.items()},
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_family`, `lang_pred` and a `score` from 0 to 1, using only `text` and without a shuffle.

    Text that is null or has no letters is labelled `und`, with a null family and a score of 0. Predictions are
    deterministic. Exact ties go to the class containing the alphabetically first language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict[str, pa.Array]:
        family, language, score = zip(
            *map(broadcast_model.value.predict, texts.to_pylist()), strict=True
        )
        return {
            "lang_family": pa.array(family, pa.string()),
            "lang_pred": pa.array(language),
            "score": pa.array(score),
        }

    return with_computed_columns(
        docs, predict, "lang_family string, lang_pred string, score double", "text"
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows identified as a known language with at least `min_score`, leaving them unchanged.

    Text unlike any training language scores about 0.5 in each stage with multiple classes. Both stages must
    therefore reach the square root of `min_score`, so a single-class stage cannot compensate for the other.
    A model with fewer than two languages cannot discriminate, and only rejects texts with no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def check_confidence(texts: pa.Array) -> dict[str, pa.Array]:
        predictions = map(broadcast_model.value.play, texts.to_pylist())
        is_confident = [
            lang != UNDETERMINED and min(scores) ** 2 >= min_score
            for _, lang, *scores in predictions
        ]
        return {"is_clear": pa.array(is_confident)}

    flagged = with_computed_columns(
        docs.select("text", struct("*").alias("original")),
        check_confidence,
        "is_clear boolean",
        "text",
    )
    return flagged.filter("is_clear").select("original.*")


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of square-rooted relative frequencies of hashed n-grams in the lower-cased words."""
    letters = b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )
    ngrams = data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    counts = np.zeros(1 << _FEATURE_BITS, np.int32)
    for length in range(1, _LONGEST_NGRAM + 1):
        np.add.at(counts, ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS, np.int32(1))
        ngrams = ngrams[:-1] << 8 | data[length:]
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_svm(
    indices: Sequence[np.ndarray], values: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with hinge loss to sparse unit vectors labelled +1 or -1, and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    """
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(labels))
    upper_bounds = (
        _SVM_C
        * len(labels)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            margin = labels[row] * (weights[indices[row]] @ values[row])
            if (
                step := min(max(duals[row] + 1 - margin, 0), upper_bounds[row])
                - duals[row]
            ):
                duals[row] += step
                weights[indices[row]] += step * labels[row] * values[row]
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    return weights


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hash (`lot`), adding their rank as `place`.

    Hashes are uniform from 0 to 1, so a conservative cutoff drops nearly all other rows before any shuffle.
    """
    cutoffs = [(1.5 * sample_size + 50) / count for count in text_counts.values()]
    cutoff = map_from_arrays(lit(list(text_counts)), lit(cutoffs))[col("lang")]
    return _top_n_per_group(
        labelled.filter(col("lot") <= cutoff).distinct(), ["lang"], ["lot"], sample_size
    )


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, adding their row number as `place`."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], sample_size: int
) -> list[np.ndarray]:
    """Return the fitted SVM weights for each pair of language sets, with the first set as the positive class."""
    labels = [
        (language, pair_id, sign)
        for pair_id, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair, strict=True)
        for language in languages
    ]
    labels = sample.sparkSession.createDataFrame(
        pa.table(list(zip(*labels, strict=True)), ["lang", "match", "sign"])
    )
    features = with_computed_columns(
        sample,
        _build_feature_columns,
        "indices array<short>, values array<float>",
        "text",
    ).drop("text")
    examples = _top_n_per_group(
        features.join(broadcast(labels), "lang"),
        ["match", "sign"],
        ["place", "lang"],
        sample_size,
    )
    fitted = (
        examples.groupBy("match")
        .applyInArrow(_fit_class_pair, "match long, weights array<double>")
        .toArrow()
    )
    return list(fitted.sort_by("match")["weights"].to_numpy())


def _build_feature_columns(texts: pa.Array) -> dict[str, pa.Array]:
    indices, values = zip(*map(ngram_features, texts.to_pylist()), strict=True)
    offsets = counts_to_offsets([len(row) for row in indices])
    return {
        "indices": to_list_array(np.concatenate(indices).astype(np.int16), offsets),
        "values": to_list_array(np.concatenate(values), offsets),
    }


def _fit_class_pair(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("place", "ascending"), ("sign", "ascending")])

    def to_row_arrays(column: str) -> list[np.ndarray]:
        flat, counts = flatten_lists(examples[column].combine_chunks())
        return np.split(flat.to_numpy(), counts_to_offsets(counts)[1:-1])

    weights = fit_svm(
        to_row_arrays("indices"), to_row_arrays("values"), examples["sign"].to_numpy()
    )
    return pa.table({"match": examples["match"][:1], "weights": [weights]})
