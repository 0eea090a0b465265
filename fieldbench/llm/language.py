"""Language identification, trained on the labelled documents of a corpus.

The model is a fastText-style linear softmax classifier over averaged hashed subword embeddings (Joulin et al., 2017).
Its scores are calibrated on held-out passages so that low-confidence predictions can be rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.draws import RandomColumnGenerator
from fieldbench.llm.batches import (
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    struct_array,
    sanitize_text,
)
from fieldbench.llm.tables import checkpoint_and_release, with_struct_fields
from fieldbench.llm.words import HASH_STEP, WordBatch
from fieldbench.operators.skew import join_skewed_groups

UNDETERMINED = "und"
_LETTER = r"\p{L}"
# Every Nth sampled text of each language is held out from training and used for calibration.
_CALIBRATION_STRIDE = 5
# A label with at least this mean probability on another label's texts is treated as an alias of that label.
_ALIAS_THRESHOLD = 0.1

# Subwords are byte n-grams of these lengths, taken from the normalized word.
SUBWORD_BYTES = range(2, 6)
_BUCKET_BITS, _DIMENSIONS = 18, 16
_BATCH_PASSAGES = 32
_TRAINING_WORDS = 64
_LEARNING_RATE = 4.0
_CALIBRATION_PASSAGES = 2_000
_CALIBRATION_WORDS = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier. Each row of ``aliases`` flags a language and the labels it is confused with."""

    languages: tuple[str, ...]
    classifier: SubwordModel | None
    aliases: np.ndarray

    def identify(
        self, docs: DataFrame, text_col: str = "text", min_confidence: float = 0.65
    ) -> DataFrame:
        """Add the predicted ``lang_pred``, its calibrated probability ``score`` and a low-confidence ``rejected`` flag.

        Predictions use only the text, without truncation. Mixed languages, unknown scripts and short ambiguous texts
        get low scores. Confusion between aliases of one language, such as 'en' and 'EN', lowers the score but does not
        cause rejection. Text that is null or has no letters is ``UNDETERMINED``, with score 0, and is rejected. A model
        with no languages marks every text as undetermined, but rejects only those without letters. Ties go to the
        first language by name. All rows and columns are preserved, except that existing columns with the three output
        names are overwritten. No shuffle is needed, and ``docs`` may be empty or a streaming DataFrame.
        """
        if self.classifier is None:
            has_no_letters = ~sanitize_text(column(text_col)).rlike(_LETTER)
            return docs.withColumns(
                {
                    "lang_pred": F.lit(UNDETERMINED),
                    "score": F.lit(0.0),
                    "rejected": has_no_letters,
                }
            )

        def predict(texts: pa.Array) -> pa.Array:
            probabilities = self.classifier.probabilities(
                *self.classifier.logits(texts)
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            top_class = probabilities.argmax(axis=1)
            is_confident = (
                probabilities.sum(axis=1, where=self.aliases[top_class])
                >= min_confidence
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letter, top_class, len(self.languages))
            )
            scores = np.where(has_letter, probabilities.max(axis=1), 0)
            return struct_array(
                lang_pred=labels, score=scores, rejected=~(has_letter & is_confident)
            )

        prediction = map_texts(
            predict,
            "lang_pred string, score double, rejected boolean",
            column(text_col),
        )
        return with_struct_fields(docs, prediction)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 4_000,
    sample_bytes: int = 8 * 2**20,
    steps_per_language: int = 400,
    max_steps: int = 4_000,
    seed: int = 0,
) -> LanguageModel:
    """Train and calibrate a model on a stratified sample of at most ``sample_rows`` texts and ``sample_bytes`` bytes.

    Half of each budget is split equally among the labels, so that rare languages are represented, and half in
    proportion to label frequency. Training and calibration then correct for this oversampling, so a spurious label has
    no more weight than it does in the corpus. Any number of labels is supported; raise the budgets for a corpus with
    many real languages.

    Sampling is based on a hash of the text, so duplicates count once and row order does not matter. Texts are never
    truncated: one that alone exceeds its label's byte quota is excluded, as are rows with no label or no letters. If
    the sample is empty, the model has no languages.
    """
    labelled = docs.select(
        column(label_col).cast("string").alias("label"),
        sanitize_text(column(text_col)).alias("text"),
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    sample = sorted(_sample(labelled, sample_rows, sample_bytes, seed))
    if not sample:
        return LanguageModel((), None, np.zeros((0, 0), bool))
    labels, ranks, texts, corpus_counts = (
        np.array(values, object) for values in zip(*sample)
    )
    languages, first_indices, classes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    corpus_counts = corpus_counts[first_indices].astype(float)
    is_held_out = (ranks % _CALIBRATION_STRIDE == 0).astype(bool)

    steps = min(steps_per_language * len(languages), max_steps)
    sampling_rates = np.bincount(classes[~is_held_out]) / corpus_counts
    model = train(
        texts[~is_held_out],
        classes[~is_held_out],
        len(languages),
        steps,
        seed,
        sampling_rates,
    )
    confusion = np.eye(len(languages), dtype=np.float32)
    if is_held_out.any():
        texts = texts[is_held_out]
        classes = classes[is_held_out]
        n_held_out = np.bincount(classes)[classes]
        model = calibrate(
            model, texts, classes, seed, corpus_counts[classes] / n_held_out
        )
        probabilities = model.probabilities(*model.logits(pa.array(texts, pa.string())))
        np.add.at(confusion, classes, probabilities / n_held_out[:, None])
    return LanguageModel(tuple(languages), model, confusion >= _ALIAS_THRESHOLD)


def _sample(
    labelled: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[tuple[str, int, str, int]]:
    """Collect each label's lowest-hash texts up to its quota, as ``(label, rank, text, label's text count)`` tuples."""
    n_texts = F.greatest(F.approx_count_distinct("text"), F.lit(1)).alias("n_texts")
    label_stats = checkpoint_and_release(
        labelled.groupBy("label").agg(F.count("*").alias("size"), n_texts)
    )
    n_labels, total_texts = label_stats.agg(F.count("*"), F.sum("n_texts")).first()
    if not n_labels:
        return []
    quota_fraction = (F.col("n_texts") / total_texts + 1 / n_labels) / 2
    row_quota = max_rows * quota_fraction
    byte_quota = max_bytes * quota_fraction
    # Prefilter to about twice the row quota so the window below sorts few texts regardless of corpus size.
    random_key = RandomColumnGenerator(["text"], seed).uniform("language sample")
    n_bytes = F.octet_length("text")
    is_candidate = (random_key < 2 * row_quota / F.col("n_texts")) & (
        n_bytes <= byte_quota
    )
    candidates = (
        join_skewed_groups(labelled, label_stats, "label", ["text"])
        .filter(is_candidate)
        .distinct()
    )
    label_window = Window.partitionBy("label").orderBy(random_key, "text")
    ranked = candidates.withColumns(
        {
            "place": F.row_number().over(label_window),
            "used": F.sum(n_bytes).over(label_window),
        }
    )
    within_quota = ranked.filter(
        (F.col("place") <= row_quota) & (F.col("used") <= byte_quota)
    )
    return [
        tuple(row)
        for row in within_quota.select("label", "place", "text", "n_texts").collect()
    ]


@dataclass(frozen=True)
class SubwordModel:
    """Linear classifier over averaged subword embeddings. Unseen subwords have a zero embedding.

    ``embeddings`` has one column per hash bucket and ``weights`` has one per class. The logits of a text with ``n``
    subwords are scaled by ``sharpness * n / (n + half_evidence)``, because an average over few subwords is less
    reliable than an average over many.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count of each full text. Each distinct word is embedded only once."""
        words = WordBatch(texts)
        codes, vocabulary = words.coded()
        word_sums = np.zeros((len(self.embeddings) + 1, len(vocabulary)))
        for buckets, counts in hash_subwords(normalize_words(vocabulary)):
            offsets = lengths_to_offsets(counts)
            word_sums += [
                *(
                    segment_sums(component.take(buckets), offsets)
                    for component in self.embeddings
                ),
                counts,
            ]
        *text_sums, n_subwords = (
            segment_sums(component.take(codes), words.offsets)
            for component in word_sums
        )
        return (
            np.array(text_sums) / np.maximum(n_subwords, 1)
        ).T @ self.weights, n_subwords

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * n_subwords / (n_subwords + self.half_evidence))[:, None]
        )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word, keep only its letters and combining marks, and pad it with a space on each side."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    return pc.binary_join_element_wise("", letters, "", " ")


def hash_subwords(normalized_words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each subword size, return the hash buckets of all subwords in word order and the subword count per word."""
    data, offsets = to_byte_buffer(normalized_words)
    lengths = np.where(np.diff(offsets) > 2, np.diff(offsets), 0)
    ngrams, result = data.astype(np.uint64), []
    for size in SUBWORD_BYTES:
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        counts = np.maximum(lengths - size + 1, 0)
        result.append(
            (
                (
                    ngrams[concat_ranges(offsets[:-1], counts)] * HASH_STEP
                    >> 64 - _BUCKET_BITS
                ).view(np.int64),
                counts,
            )
        )
    return result


def train(
    texts: Sequence[str],
    classes: np.ndarray,
    n_classes: int,
    steps: int,
    seed: int,
    sampling_rates: np.ndarray | float = 1.0,
) -> SubwordModel:
    """Train a model by stochastic gradient descent on random passages, decaying the learning rate linearly to zero.

    ``sampling_rates`` is the fraction of each class included in ``texts``. Its logarithm is added to the logits during
    training only (logit adjustment, Menon et al., 2021), so the model learns the class priors of the full corpus. The
    model has no intercept, so it still favours no class for a text made of unseen subwords.
    """
    rng = np.random.default_rng(seed)
    words = WordBatch(pa.array(texts, pa.string()))
    codes, vocabulary = words.coded()
    normalized_words = normalize_words(vocabulary)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, n_classes))
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        text_indices, starts, lengths = _sample_passages(
            words, _BATCH_PASSAGES, _TRAINING_WORDS, rng
        )
        word_passage_ids = np.repeat(np.arange(_BATCH_PASSAGES), lengths)
        subwords = hash_subwords(
            normalized_words.take(codes[concat_ranges(starts, lengths)])
        )
        passage_ids = np.concatenate(
            [np.repeat(word_passage_ids, counts) for _, counts in subwords]
        )
        buckets, bucket_indices = np.unique(
            np.concatenate([buckets for buckets, _ in subwords]), return_inverse=True
        )
        features = np.zeros((_BATCH_PASSAGES, len(buckets)))
        np.add.at(
            features.reshape(-1),
            passage_ids * len(buckets) + bucket_indices,
            1 / np.bincount(passage_ids)[passage_ids],
        )

        hidden = features @ embeddings[buckets]
        errors = _softmax(hidden @ weights + np.log(sampling_rates))
        errors[np.arange(_BATCH_PASSAGES), classes[text_indices]] -= 1
        embeddings[buckets] -= features.T @ (learning_rate * errors @ weights.T)
        weights -= learning_rate / _BATCH_PASSAGES / _DIMENSIONS * hidden.T @ errors

    # Only the column space of the weights affects the logits, so with few classes this reduces dimensions losslessly.
    basis, reduced_weights = np.linalg.qr(weights)
    return SubwordModel(
        np.ascontiguousarray((embeddings @ basis.astype(np.float32)).T), reduced_weights
    )


def calibrate(
    model: SubwordModel,
    texts: Sequence[str],
    classes: np.ndarray,
    seed: int,
    sample_weights: np.ndarray | None = None,
) -> SubwordModel:
    """Return the model with the temperature scaling that minimizes log loss on held-out passages of varying length.

    ``sample_weights`` is the number of corpus texts that each held-out text represents.
    """
    rng = np.random.default_rng(seed)
    words = WordBatch(pa.array(texts, pa.string()))
    text_indices, starts, lengths = _sample_passages(
        words, _CALIBRATION_PASSAGES, _CALIBRATION_WORDS, rng, sample_weights
    )
    logits, n_subwords = model.logits(
        pa.array(words.passages(starts, starts + lengths))
    )
    # Label smoothing keeps the temperature finite when no passage is misclassified.
    targets = (
        classes[text_indices, None] == np.arange(logits.shape[1])
    ) + 1 / _CALIBRATION_PASSAGES / logits.shape[1]

    def log_loss(candidate: SubwordModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        ).sum()

    candidates = (
        replace(model, sharpness=sharpness, half_evidence=half_evidence)
        for sharpness in np.geomspace(0.25, 16, 19)
        for half_evidence in np.geomspace(1, 512, 10)
    )
    return min(candidates, key=log_loss)


def _sample_passages(
    words: WordBatch,
    n: int,
    max_words: int,
    rng: np.random.Generator,
    sample_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Sample ``n`` passages of log-uniform length and return their text indices, start word offsets and lengths."""
    text_indices = rng.choice(
        len(words.counts),
        n,
        p=None if sample_weights is None else sample_weights / sample_weights.sum(),
    )
    lengths = np.minimum(
        (max_words ** rng.random(n)).astype(np.int64), words.counts[text_indices]
    )
    return (
        text_indices,
        words.offsets[text_indices]
        + rng.integers(words.counts[text_indices] - lengths + 1),
        lengths,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
