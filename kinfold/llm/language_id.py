"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword (Dietterich and Bakiri, 1995), and each bit is predicted by a
binary logistic classifier over byte n-grams. The predicted language is the one whose codeword has
the lowest decoding loss. Each bit's loss is weighted by its accuracy for that language (Escalera,
Pujol and Radeva, 2008), which makes decoding robust to a few misclassified bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from kinfold.llm.runtime import with_arrow_columns
from kinfold.llm.sampling import collect_training_sample
from kinfold.llm.words import Words

UNDETERMINED = "und"

# Limits on the training sample, which is balanced across languages, and on the number of languages.
SAMPLE_TEXTS = 20_000
SAMPLE_BYTES = 6 * 1024 * 1024
MAX_LANGUAGES = 1000

# A prediction is ambiguous if the top two probabilities differ by less than this.
AMBIGUITY_MARGIN = 0.2

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18

# Maximum words per training snippet. Confidence stops growing with text length beyond this.
SNIPPET_WORDS = 16

_EXHAUSTIVE_CODE_LANGUAGES = 6
_SNIPPETS_PER_BATCH = 1024
_LEARNING_RATE = 0.3
_CALIBRATION_FRACTION = 0.1
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by ``fit_language_model``.

    Attributes:
        languages: Language labels, in alphabetical order.
        codewords: Code matrix of 1 and -1, indexed by language and bit.
        weights: Classifier coefficients, indexed by bit and hashed n-gram.
        reliability: Normalized decoding weights, indexed by language and bit.
        sharpness: Inverse temperature that converts loss differences to log-odds.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float

    def predict(self, texts: pa.Array, margin: float) -> list[np.ndarray]:
        """Return the predicted language, its probability and an ambiguity flag for each text."""
        if not self.languages:
            return [np.full(len(texts), value) for value in (UNDETERMINED, 0.0, True)]
        words = Words.of_letters(*flatten_bytes(texts))
        logits = _compute_bit_logits(
            self.weights, hash_ngrams(words.distinct), words.codes, words.offsets
        )
        losses = decoding_losses(logits, self.codewords, self.reliability)
        probs = _losses_to_probabilities(losses, self.sharpness)
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        return [
            np.where(
                has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
            ),
            np.where(has_letter, sorted_probs[:, -1], 0.0),
            ~has_letter | (sorted_probs[:, -1] - sorted_probs[:, -2] < margin),
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, its probability ``score``, and ``ambiguous``.

    Null texts and texts without letters are labeled "und", scored 0 and flagged as ambiguous, as
    are all texts if the model has no languages. Ties resolve to the alphabetically first language
    and are flagged as ambiguous. No shuffle is needed, and duplicate rows are preserved. Input
    columns pass through, but are overwritten if they share a name with an output column.
    """
    return with_arrow_columns(
        docs,
        [F.col("text").cast("string")],
        lambda texts: model.predict(texts, margin),
        "lang_pred string, score double, ambiguous boolean",
    )


def fit_language_model(
    docs: DataFrame, max_texts: int = SAMPLE_TEXTS, max_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train a model on a sample of at most ``max_texts`` full texts and ``max_bytes`` bytes.

    Rows with a null ``lang`` or ``text`` are ignored. If no rows remain, or the input is empty,
    the model has no languages.
    """
    examples = docs.selectExpr("string(text) AS text", "string(lang) AS label")
    examples = examples.where(f"label != '{UNDETERMINED}'")
    label_counts = examples.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    count_by_label = F.create_map(
        *(F.lit(value) for row in label_counts or [("", 1)] for value in row)
    )
    sample = collect_training_sample(
        examples, max_texts, max_bytes, handicap=count_by_label[F.col("label")]
    )

    words = Words.of_letters(*flatten_bytes(sample["text"].combine_chunks()))
    rng = np.random.default_rng(0)
    snippet_offsets = _snippet_offsets(words, rng)
    text_indices = np.searchsorted(words.offsets, snippet_offsets[:-1], "right") - 1
    labels = sample["label"].take(text_indices)
    languages = pc.unique(labels).sort()
    class_ids = pc.index_in(labels, languages).to_numpy()
    codewords = make_codewords(len(languages))
    targets = codewords[class_ids]

    features = hash_ngrams(words.distinct)
    order = rng.permutation(len(class_ids))
    holdout_idx, train_idx = np.split(order, [int(len(order) * _CALIBRATION_FRACTION)])
    weights = _fit_bit_classifiers(
        features, words.codes, snippet_offsets, targets, train_idx
    )
    logits = _compute_bit_logits(weights, features, words.codes, snippet_offsets)[
        holdout_idx
    ]
    decoding_weights = _compute_decoding_weights(
        logits * targets[holdout_idx] > 0, class_ids[holdout_idx], len(languages)
    )
    inv_temperature = _fit_inverse_temperature(
        decoding_losses(logits, codewords, decoding_weights), class_ids[holdout_idx]
    )
    return LanguageModel(
        tuple(languages.to_pylist()),
        codewords,
        weights,
        decoding_weights,
        inv_temperature,
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for few languages, else the best-separated random code."""
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return np.where(
            (splits >> np.arange(num_languages)[:, None]) & 1, 1, -1
        ).astype(np.int8)
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + num_bits, 1).max()
    ).astype(np.int8)


def decoding_losses(
    logits: np.ndarray, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted logistic loss of each text against each language's codeword."""
    positive_loss = np.logaddexp(0, -logits)
    negative_loss = np.logaddexp(0, logits)
    return (
        positive_loss @ (weights * (codewords > 0)).T
        + negative_loss @ (weights * (codewords < 0)).T
    )


def hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of each space-padded word, and the per-word offsets."""
    data, offsets = flatten_bytes(words)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")).astype(np.uint32)
    lengths = np.diff(offsets) + 2
    ends = np.cumsum(lengths)
    ngrams = np.empty((len(data), MAX_NGRAM_LENGTH), np.uint32)
    in_bounds = np.ones(ngrams.shape, bool)
    packed = np.zeros_like(data)
    for shift in range(MAX_NGRAM_LENGTH):
        packed = packed << 8 | np.roll(data, -shift)
        ngrams[:, shift] = (packed * _FIBONACCI_MULTIPLIER) >> (32 - FEATURE_BITS)
        if shift:
            in_bounds[ends - shift, shift:] = False
    counts = sum(lengths - shift for shift in range(MAX_NGRAM_LENGTH))
    return ngrams[in_bounds].view(np.int32), lengths_to_offsets(counts)


def _length_scale_factors(word_counts: np.ndarray) -> np.ndarray:
    """Return factors that make summed logits grow as sqrt(word count), up to ``SNIPPET_WORDS``."""
    return np.sqrt(np.minimum(word_counts, SNIPPET_WORDS)) / np.maximum(word_counts, 1)


def _compute_bit_logits(
    weights: np.ndarray, features: tuple, word_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the logit of each bit for each word sequence."""
    ngrams, ngram_offsets = features
    ngrams = ngrams.astype(np.intp)
    word_ids = word_ids.astype(np.intp)
    logits = np.empty((len(offsets) - 1, len(weights)))
    for bit, bit_weights in enumerate(weights):
        logits[:, bit] = segment_sums(
            segment_sums(bit_weights[ngrams], ngram_offsets)[word_ids], offsets
        )
    return logits * _length_scale_factors(np.diff(offsets))[:, None]


def _snippet_offsets(words: Words, rng: np.random.Generator) -> np.ndarray:
    """Split texts into random snippets, favoring short ones because they are harder to classify."""
    lengths = np.rint(SNIPPET_WORDS ** rng.random(len(words.codes))).astype(np.int64)
    boundaries = np.cumsum(lengths)
    return np.union1d(words.offsets, boundaries[boundaries < len(words.codes)])


def _fit_bit_classifiers(
    features: tuple,
    word_ids: np.ndarray,
    snippet_offsets: np.ndarray,
    targets: np.ndarray,
    train_idx: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression per bit with one AdaGrad epoch over the ``train_idx`` snippets."""
    ngrams, ngram_offsets = features
    word_counts = np.diff(snippet_offsets)
    ngram_counts = np.diff(ngram_offsets)
    weights = np.zeros((targets.shape[1], 2**FEATURE_BITS), np.float32)
    grad_sq_sums = np.ones_like(weights)
    # Use smaller batches for a small sample so that it still gets enough gradient updates.
    for batch_slice in bounded_slices(
        np.ones(len(train_idx)), min(_SNIPPETS_PER_BATCH, len(train_idx) // 100)
    ):
        batch_idx = train_idx[batch_slice]
        words = word_ids[
            concat_ranges(snippet_offsets[batch_idx], word_counts[batch_idx])
        ]
        encoded = pa.array(
            ngrams[concat_ranges(ngram_offsets[words], ngram_counts[words])]
        ).dictionary_encode()
        feature_ids = np.asarray(encoded.dictionary, np.intp)
        inverse_idx = np.asarray(encoded.indices, np.intp)
        offsets = lengths_to_offsets(ngram_counts[words])[
            lengths_to_offsets(word_counts[batch_idx])
        ]
        snippet_ids = offsets_to_segment_ids(offsets)
        scale = _length_scale_factors(word_counts[batch_idx])
        for bit_weights, bit_grad_sq_sums, target in zip(
            weights, grad_sq_sums, targets[batch_idx].T, strict=True
        ):
            logits = (
                segment_sums(bit_weights[feature_ids][inverse_idx], offsets) * scale
            )
            errors = (np.tanh(logits / 2) - target) / 2 * scale
            gradient = np.bincount(inverse_idx, errors[snippet_ids])
            bit_grad_sq_sums[feature_ids] += gradient**2
            bit_weights[feature_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(bit_grad_sq_sums[feature_ids])
            )
    return weights


def _compute_decoding_weights(
    is_correct: np.ndarray, class_ids: np.ndarray, num_languages: int
) -> np.ndarray:
    """Compute each bit's accuracy for each language, normalized to sum to one per language."""
    correct_counts = np.ones((num_languages, is_correct.shape[1]))
    np.add.at(correct_counts, class_ids, is_correct)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _fit_inverse_temperature(losses: np.ndarray, class_ids: np.ndarray) -> float:
    """Grid-search the inverse temperature that maximizes the likelihood of the held-out labels."""

    def compute_log_loss(inv_temperature: float) -> float:
        return -np.log(
            _losses_to_probabilities(losses, inv_temperature)[
                np.arange(len(class_ids)), class_ids
            ]
            + 1e-9
        ).sum()

    return (
        float(min(np.geomspace(1, 32, 21), key=compute_log_loss))
        if len(class_ids)
        else 1.0
    )


def _losses_to_probabilities(losses: np.ndarray, inv_temperature: float) -> np.ndarray:
    odds = np.exp(inv_temperature * (losses.min(axis=1, keepdims=True) - losses))
    return odds / odds.sum(axis=1, keepdims=True)
