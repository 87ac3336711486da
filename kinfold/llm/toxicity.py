"""Sentence-level toxicity classifier trained on document labels by multiple-instance learning.

A document is toxic if any of its sentences is, so its score is the noisy-or of the sentence scores,
1 - (1 - p1)(1 - p2)... (Maron and Lozano-Pérez, 1998). Training attributes each label to the
sentences that explain it, and a single toxic sentence isn't diluted by a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    bounded_slices,
    build_binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from kinfold.llm.runtime import with_arrow_columns
from kinfold.llm.sampling import prefilter_lowest_ranked, collect_training_sample
from kinfold.llm.words import Words
from kinfold.operators.joins import aggregate

THRESHOLD = 0.3

# Size limits for the training sample.
SAMPLE_TEXTS = 20_000
SAMPLE_BYTES = 32 * 1024 * 1024

# A word's features are the word itself and its prefixes in this range of byte lengths.
SHORTEST_STEM, LONGEST_STEM = 3, 8
FEATURE_BITS = 22

# Only cues get a weight: the features most associated with toxic documents, provided they occur
# in those documents often enough.
MAX_CUES = 1000
MIN_TOXIC_USES = 2

# Family-wise error rate: the probability that any feature is deemed significant by chance.
_FALSE_CUE_RATE = 0.1
_SPARSITY_PENALTY = 0.2
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2
_INITIAL_BIAS = -7.0
# Probability that a document is labelled toxic although none of its sentences is.
_LABEL_NOISE = 0.002
# Fraction of a toxic text's sentences kept by dropout in each step of fitting the significant cues.
_KEEP_FRACTION = 0.4
_TRAINING_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Sentences:
    """The tokenized sentences of a batch of texts, excluding sentences without words.

    Attributes:
        features: The hashed features of each distinct word, delimited by ``feature_offsets``.
        codes: The dictionary-encoded words of each sentence, delimited by ``word_offsets``.
        text_offsets: The index of each text's first sentence.
        spans: Each sentence's start and stop byte offsets in the concatenated texts.
    """

    features: np.ndarray
    feature_offsets: np.ndarray
    codes: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Sentences":
        """Split texts into sentences at newlines, and at whitespace after ".", "!" or "?"."""
        words = Words.of_letters(data, offsets)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary = np.append(data == ord("\n"), True)
        is_boundary[1:-1] |= is_terminator[:-1] & (data[1:] <= ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words_before = np.searchsorted(words.starts, boundaries)
        non_empty = np.flatnonzero(np.diff(words_before))
        first_words = words_before[non_empty]
        return cls(
            *_word_features(words.distinct),
            words.codes,
            np.append(first_words, len(words.codes)),
            np.searchsorted(first_words, words.offsets),
            np.column_stack([words.starts[first_words], boundaries[non_empty + 1]]),
        )

    def holdings(self, feature_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature for each occurrence of the selected features."""
        offsets = lengths_to_offsets(feature_mask)[self.feature_offsets]
        counts = np.diff(offsets)[self.codes]
        feature_ids = self.features[feature_mask][
            concat_ranges(offsets[self.codes], counts)
        ]
        return np.repeat(offsets_to_segment_ids(self.word_offsets), counts), feature_ids


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's logit is ``bias`` plus the ``weights`` of its ``cues``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array, threshold: float) -> list:
        """Return each text's score, and its sentences that individually reach ``threshold``."""
        data, offsets = flatten_bytes(texts)
        sentences = Sentences.of(data, offsets)
        feature_weights = np.zeros(2**FEATURE_BITS, np.float32)
        feature_weights[self.cues] = self.weights
        word_weights = segment_sums(
            feature_weights[sentences.features], sentences.feature_offsets
        )
        logits = self.bias + segment_sums(
            word_weights[sentences.codes], sentences.word_offsets
        ).astype(float)
        # Sentences without cues contribute zero, so length alone never raises a text's score.
        hazards = np.logaddexp(0, logits) - np.logaddexp(0, self.bias)
        probs = -np.expm1(-hazards)

        offending = np.flatnonzero(probs >= threshold)
        spans = sentences.spans[offending]
        excerpts = build_binary_array(data, np.append(spans.ravel(), len(data)))[::2]
        start, stop = (
            spans.T - offsets[offsets_to_segment_ids(sentences.text_offsets)[offending]]
        )
        records = pa.StructArray.from_arrays(
            [start, stop, probs[offending], excerpts],
            ["start", "stop", "score", "sentence"],
        )
        record_offsets = pa.array(
            np.searchsorted(offending, sentences.text_offsets), pa.int32()
        )
        scores = -np.expm1(-segment_sums(hazards, sentences.text_offsets))
        return [scores, pa.ListArray.from_arrays(record_offsets, records)]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` for the whole ``text``, and ``offending``: sentences that reach ``threshold``.

    Each offending sentence has its ``start`` and ``stop`` in UTF-8 bytes, its ``score`` and its
    text. Text that is null or has no words scores 0. There is no shuffle, and duplicate rows are
    preserved. Other columns pass through, but existing result columns are replaced.
    """
    return with_arrow_columns(
        docs,
        [F.col("text").cast("string")],
        lambda texts: model.score(texts, threshold),
        "score double, offending array<struct<start int, stop int, score double, sentence string>>",
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = SAMPLE_TEXTS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of at most ``max_texts`` whole labelled texts and ``max_bytes`` bytes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and conflicting labels
    resolve to toxic. Without toxic examples (e.g. for empty input), every score is about 0.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate(valid_labels, ["doc_id"], "max(int(toxic)) > 0 AS label")
    ranked = doc_labels.withColumn("place", F.xxhash64("doc_id") + 2.0**63)
    sampled_labels = F.broadcast(
        prefilter_lowest_ranked(ranked, max_texts).orderBy("place").limit(max_texts)
    )
    examples = docs.selectExpr("doc_id", "string(text) AS text").join(
        sampled_labels, "doc_id"
    )
    sample = collect_training_sample(examples, max_texts, max_bytes)
    return _fit_model(sample["text"].combine_chunks(), sample["label"].to_numpy())


def _word_features(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(vocab)
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    counts = np.clip(lengths, SHORTEST_STEM - 1, LONGEST_STEM) - SHORTEST_STEM + 2
    feature_offsets = lengths_to_offsets(counts)
    stops = concat_ranges(offsets[:-1] + SHORTEST_STEM, counts)
    full_word_indices = feature_offsets[1:] - 1
    stops[full_word_indices] = offsets[1:]
    hashes = prefix_sums[stops] - np.repeat(prefix_sums[offsets[:-1]], counts)
    hashes[full_word_indices] = mix64(hashes[full_word_indices])
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32), feature_offsets


def _fit_model(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    chunks = list(
        bounded_slices(np.diff(flatten_bytes(texts)[1]), _TRAINING_BATCH_BYTES)
    )
    batches = [Sentences.of(*flatten_bytes(texts[chunk])) for chunk in chunks]
    cues, is_significant = _select_cues(batches, [is_toxic[chunk] for chunk in chunks])
    batch_offsets = lengths_to_offsets([len(batch.spans) for batch in batches])
    occurrences = [
        batch.holdings(np.isin(batch.features, cues, kind="table")) for batch in batches
    ]
    sentence_ids = np.concatenate(
        [
            pair[0] + offset
            for pair, offset in zip(occurrences, batch_offsets, strict=False)
        ]
    )
    cue_ids = np.searchsorted(cues, np.concatenate([pair[1] for pair in occurrences]))
    bag_offsets = lengths_to_offsets(
        np.concatenate([np.diff(batch.text_offsets) for batch in batches])
    )

    # Fit the significant cues with sentence dropout, so that a few can't explain away the others.
    # The remaining cues then get a weight only for texts the significant ones leave unexplained.
    mask = is_significant[cue_ids]
    lower_bounds = np.append(np.zeros(len(cues)), -np.inf)
    lower_bounds = _fit_noisy_or(
        sentence_ids[mask],
        cue_ids[mask],
        bag_offsets,
        is_toxic,
        lower_bounds,
        _KEEP_FRACTION,
    )
    weights, (bias,) = np.split(
        _fit_noisy_or(sentence_ids, cue_ids, bag_offsets, is_toxic, lower_bounds, 1),
        [-1],
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], float(bias))


def _select_cues(
    batches: list[Sentences], labels: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic texts, sorted by id, and a significance mask.

    Within each text, a feature is counted once per distinct word that has it.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for batch, is_toxic in zip(batches, labels, strict=True):
        packed_keys = np.sort(
            offsets_to_segment_ids(batch.word_offsets[batch.text_offsets]) << 32
            | batch.codes
        )
        text_ids, word_ids = np.divmod(packed_keys[run_start_mask(packed_keys)], 2**32)
        for label, class_counts in enumerate(counts):
            doc_freqs = np.bincount(
                word_ids[is_toxic[text_ids] == label], None, len(batch.feature_offsets)
            )
            np.add.at(
                class_counts,
                batch.features,
                doc_freqs.astype(np.int32)[
                    offsets_to_segment_ids(batch.feature_offsets)
                ],
            )
    candidates = np.flatnonzero(counts[1] >= MIN_TOXIC_USES)
    observed = counts[:, candidates]
    class_fractions = counts.sum(axis=1) / max(counts.sum(), 1)
    expected = class_fractions[:, None] * observed.sum(axis=0)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    llr_scores = np.where(ratios[1] > 1, (observed * np.log(ratios)).sum(axis=0), 0)
    top_k = np.argsort(-llr_scores, kind="stable")[:MAX_CUES]
    top_k = np.sort(top_k[llr_scores[top_k] > 0])
    return candidates[top_k], llr_scores[top_k] > np.log1p(
        len(candidates) / _FALSE_CUE_RATE
    )


def _fit_noisy_or(
    sentence_ids: np.ndarray,
    cue_ids: np.ndarray,
    bag_offsets: np.ndarray,
    is_toxic: np.ndarray,
    lower_bounds: np.ndarray,
    keep_fraction: float,
) -> np.ndarray:
    """Maximize the likelihood of the document labels with Adam. Return the weights, then the bias.

    Sentence ``sentence_ids[i]`` contains cue ``cue_ids[i]``, and ``bag_offsets`` groups sentences
    into texts. Parameters are clipped to ``lower_bounds``, so benign words can't offset toxic ones.
    """
    parameters = np.nan_to_num(lower_bounds, neginf=_INITIAL_BIAS)
    first_moment = np.zeros(len(lower_bounds))
    second_moment = np.zeros(len(lower_bounds))
    bag_ids = offsets_to_segment_ids(bag_offsets)
    rng = np.random.default_rng(0)
    dropout_candidates = np.flatnonzero(is_toxic[bag_ids])
    for step in range(1, _TRAINING_STEPS + 1):
        logits = parameters[-1] + np.bincount(
            sentence_ids, parameters[cue_ids], len(bag_ids)
        )
        odds = np.exp(np.minimum(logits, 30))
        odds[dropout_candidates] *= rng.random(len(dropout_candidates)) < keep_fraction
        bag_hazards = np.minimum(
            segment_sums(np.log1p(odds), bag_offsets) + _LABEL_NOISE, 30
        )
        logit_grads = (
            np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)[bag_ids]
            * odds
            / (1 + odds)
        )
        weight_grads = np.bincount(
            cue_ids, logit_grads[sentence_ids], len(lower_bounds) - 1
        )
        gradient = np.append(weight_grads + _SPARSITY_PENALTY, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        parameters = np.maximum(parameters, lower_bounds)
    return parameters
