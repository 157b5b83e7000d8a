"""Toxicity classification using an SVM with a subsequence string kernel and the Nystroem approximation.

The kernel between two sentences sums the subsequence kernel over their distinct words. After projection
onto a few hundred landmark words (Williams and Seeger, 2001), a sentence's margin is a sum of per-word
scores, so each task evaluates the kernel only once per distinct word. A text's score is the maximum
over its sentences, regardless of how much clean text it contains.

Labels may apply to single sentences or to longer texts. Training uses multiple-instance learning
(Andrews et al., 2002): all sentences of a clean text are negatives, and the algorithm alternates between
selecting the positive sentences of toxic texts and refitting the model.
"""

import random
import string
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.llm.batches import map_texts, run_starts
from swellmark.llm.subsequence_kernel import (
    WORD_CHARS,
    LandmarkKernel,
    Sentences,
    Words,
    split_sentences,
)
from swellmark.operators.partitioning import core_count
from swellmark.workspace import materialize, scratch_tables

CACHE_BITS = 21
WORDS_PER_STEP, SENTENCES_PER_STEP = 8192, 512
SENTENCES_PER_TEXT = 2
# Critical value of the likelihood-ratio statistic, exceeded by chance for 1 in 100,000 words.
SIGNIFICANCE_THRESHOLD = 19.5
STEM_CHARS = 5
# Misclassification costs relative to a toxic sentence. One false positive sentence flags a whole clean text,
# and synthetic typos should widen the margin only where they do not conflict with clean words.
CLEAN_COST, MISSPELT_COST = 10.0, 0.2
SCORED_SENTENCES = pa.list_(
    pa.struct({"margin": pa.float64(), "sentence": pa.string()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM parameters.

    A sentence's margin is ``bias`` plus the sum of its word scores. A word's score is the dot product
    of its landmark kernel values and ``coefficients``.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 4000
) -> DataFrame:
    """Return ``text, toxic`` for at most ``max_per_class`` documents per class, sampled by a hash of the ID.

    Only IDs are shuffled. Labels that are null or have no matching document are ignored, and a document
    with conflicting labels is treated as toxic.
    """
    matched_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_df, clean_df = (
        matched_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (True, False)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize(toxic_df.union(clean_df))), "doc_id")
        .drop("doc_id")
    )


def train_toxicity(
    examples: DataFrame,
    n_landmarks: int = 256,
    passes: int = 3,
    max_sentences: int = 3000,
    cost: float = 5.0,
) -> ToxicityModel:
    """Train the SVM on ``text`` and ``toxic`` columns, dropping duplicate rows and null labels.

    Each pass scores all examples in Spark and adds at most ``max_sentences`` per class to the training
    set, drawn from each text's top-scoring sentences. Landmarks are the words most associated with toxic
    texts, plus the clean words most similar to them. If either class is missing, the model predicts
    every text as clean.
    """
    with scratch_tables():
        labelled_df = examples.select("text", F.col("toxic").cast("boolean")).dropna(
            subset="toxic"
        )
        labelled_df = materialize(
            labelled_df.repartition(core_count(examples), "text").distinct()
        )
        markers = _select_marker_words(labelled_df, n_landmarks * 5 // 8)
        if not markers:
            return ToxicityModel([], np.zeros(0), -1.0)
        model = initial_model = _init_uniform_model(markers)
        positives, negatives = set(), set()
        for _ in range(passes):
            new_positives, hard_negatives = _label_sentences(
                labelled_df, model, markers, max_sentences
            )
            positives, negatives = positives | new_positives, negatives | hard_negatives
            landmarks = markers + _find_hard_negative_words(
                initial_model, negatives, n_landmarks - len(markers)
            )
            signed_costs = dict.fromkeys(
                _augment_with_typos(positives, markers), cost * MISSPELT_COST
            )
            signed_costs |= dict.fromkeys(positives, cost) | dict.fromkeys(
                negatives, -cost * CLEAN_COST
            )
            model = _fit(landmarks, signed_costs)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] that is at least 0.5 if any sentence of ``text`` is classified as toxic.

    Null texts and texts with no words score 0, and duplicate rows are preserved. No shuffle is required.
    """
    return map_texts(docs, "score", _Scorer(model).text_scores, pa.float64())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, leaving their columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.where(F.col("score") < threshold).select("row.*")


class _Scorer:
    """Per-task model scorer with a fixed-size cache of word scores."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    @cached_property
    def kernel(self) -> LandmarkKernel:
        return LandmarkKernel(self.model.landmarks)

    @cached_property
    def memo(self) -> np.ndarray:
        return np.zeros(2**CACHE_BITS, [("key", np.uint64), ("value", np.float64)])

    def word_values(self, words: Words) -> np.ndarray:
        scores = np.zeros(len(words))
        for start in range(0, len(words), WORDS_PER_STEP):
            batch = slice(start, start + WORDS_PER_STEP)
            scores[batch] = np.einsum(
                "wl,l->w", self.kernel(words[batch]), self.model.coefficients
            )
        return scores

    def margins(self, sentences: Sentences) -> np.ndarray:
        slots = (sentences.keys >> (64 - CACHE_BITS)).astype(np.intp)
        entries = self.memo.take(slots)
        cache_misses = np.flatnonzero(entries["key"] != sentences.keys)
        _, unique_indices, inverse = np.unique(
            sentences.keys[cache_misses], return_index=True, return_inverse=True
        )
        entries["key"] = sentences.keys
        entries["value"][cache_misses] = self.word_values(
            sentences.words[cache_misses[unique_indices]]
        )[inverse]
        self.memo[slots[cache_misses]] = entries[cache_misses]
        sentence_keys = np.repeat(sentences.starts, sentences.lengths).view(np.uint64)
        is_duplicate = pd.Index(sentences.keys ^ sentence_keys).duplicated()
        return (
            np.add.reduceat(
                np.where(is_duplicate, 0, entries["value"]), sentences.starts
            )
            + self.model.bias
        )

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts.to_pylist())
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, sentences.text_numbers, self.margins(sentences))
        return (1 + np.tanh(max_margins)) / 2


def _most_toxic_sentences(
    scorer: _Scorer, texts: pa.Array
) -> list[list[tuple[float, str]]]:
    sentences = split_sentences(texts.to_pylist())
    sentences_pdf = pd.DataFrame(
        {
            "text": sentences.text_numbers,
            "start": sentences.starts,
            "length": sentences.lengths,
        }
    )
    ranked_pdf = sentences_pdf.assign(margin=scorer.margins(sentences)).sort_values(
        "margin", ascending=False, kind="stable"
    )
    top_sentences = [[] for _ in range(len(texts))]
    for text_idx, start, length, margin in (
        ranked_pdf.groupby("text").head(SENTENCES_PER_TEXT).itertuples(index=False)
    ):
        top_sentences[text_idx].append(
            (margin, " ".join(sentences.words[start : start + length].strings()))
        )
    return top_sentences


def _distinct_words(texts: pa.Array) -> list[list[str]]:
    sentences = split_sentences(texts.to_pylist())
    words = sentences.words.strings()
    counts = np.bincount(sentences.text_numbers, sentences.lengths, len(texts))
    return [
        sorted(set(words[start : start + int(count)]))
        for start, count in zip(run_starts(counts), counts)
    ]


def _select_marker_words(labelled_df: DataFrame, limit: int) -> list[str]:
    """Return words that are far more frequent in toxic texts than in clean ones, most significant first.

    A word too rare to be significant on its own still qualifies if its stem is significant.
    """
    # Near-duplicates usually share a bottom-k MinHash sketch. Deduplicate on it to avoid inflating rare word counts.
    sketch = F.slice(
        F.sort_array(F.transform("words", lambda word: F.xxhash64(word))), 1, 4
    )
    deduped_df = materialize(
        map_texts(labelled_df, "words", _distinct_words, pa.list_(pa.string()))
        .groupBy("toxic", sketch.alias("sketch"))
        .agg(F.min("words").alias("words"))
    )
    n_toxic, n_clean = deduped_df.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return []
    toxic_doc_freq = F.count_if("toxic")
    clean_doc_freq = F.count_if(~F.col("toxic"))
    statistic = 2 * sum(
        F.zeroifnull(
            observed * F.log(observed / F.count("*") * (n_toxic + n_clean) / class_size)
        )
        for observed, class_size in (
            (toxic_doc_freq, n_toxic),
            (clean_doc_freq, n_clean),
        )
    )
    is_overrepresented = toxic_doc_freq / n_toxic > 10 * clean_doc_freq / n_clean

    def score_toxic_terms(terms: Column, col_name: str) -> DataFrame:
        grouped = deduped_df.select("toxic", F.explode(terms).alias(col_name)).groupBy(
            col_name
        )
        return grouped.agg(
            F.when(is_overrepresented, statistic).alias(f"{col_name}_statistic")
        ).dropna()

    def stem(word: Column | str) -> Column:
        return F.left(word, F.lit(STEM_CHARS))

    ranked_rows = (
        score_toxic_terms(F.col("words"), "word")
        .join(
            score_toxic_terms(F.array_distinct(F.transform("words", stem)), "stem"),
            stem("word") == F.col("stem"),
            "left",
        )
        .withColumn("statistic", F.greatest("word_statistic", "stem_statistic"))
        .orderBy(
            F.col("statistic") < SIGNIFICANCE_THRESHOLD,
            F.desc("word_statistic"),
            "word",
        )
        .take(limit)
    )
    # Very small samples cannot reach significance, so cap the threshold at half the highest statistic.
    threshold = min(
        SIGNIFICANCE_THRESHOLD,
        max((row.statistic / 2 for row in ranked_rows), default=0),
    )
    return [row.word for row in ranked_rows if row.statistic >= threshold]


def _init_uniform_model(markers: list[str]) -> ToxicityModel:
    """Create an initial model that scores each marker word at about 1, regardless of similar markers."""
    gram = LandmarkKernel(markers)(Words.of(markers)) + 0.01 * np.eye(len(markers))
    return ToxicityModel(markers, np.linalg.solve(gram, np.ones(len(markers))), -0.5)


def _label_sentences(
    labelled_df: DataFrame, model: ToxicityModel, markers: list[str], limit: int
) -> tuple[set[str], set[str]]:
    """Select toxic and clean training sentences from each text's top-scoring sentences.

    To filter out label noise, toxic sentences must contain a marker word and clean sentences must not.
    """
    scored_df = map_texts(
        labelled_df,
        "worst",
        partial(_most_toxic_sentences, _Scorer(model)),
        SCORED_SENTENCES,
    )
    sentences_df = materialize(scored_df.select("toxic", F.inline("worst")))
    has_marker = F.exists(F.split("sentence", " "), lambda word: word.isin(markers))
    toxic_df = sentences_df.where(F.col("toxic") & has_marker).orderBy(
        F.xxhash64("sentence")
    )
    clean_df = sentences_df.where(~F.col("toxic") & ~has_marker).orderBy(
        F.desc("margin"), "sentence"
    )
    return tuple(
        {row.sentence for row in df.take(limit)} for df in (toxic_df, clean_df)
    )


def _find_hard_negative_words(
    model: ToxicityModel, clean_sentences: set[str], limit: int
) -> list[str]:
    """Return the top-scoring words in clean sentences, excluding the model's landmarks."""
    words = sorted(
        {word for sentence in clean_sentences for word in sentence.split()}.difference(
            model.landmarks
        )
    )
    scores = _Scorer(model).word_values(Words.of(words))
    return [words[i] for i in np.argsort(-scores, kind="stable")[:limit]]


def _augment_with_typos(sentences: set[str], markers: list[str]) -> list[str]:
    """Return a copy of each sentence with a random letter inserted into its marker words."""
    rng = random.Random(0)
    eligible_markers = {word for word in markers if 1 < len(word) < WORD_CHARS}

    def insert_typo(word: str) -> str:
        position = rng.randrange(1, len(word))
        return word[:position] + rng.choice(string.ascii_lowercase) + word[position:]

    return [
        " ".join(
            insert_typo(word) if word in eligible_markers else word
            for word in sentence.split()
        )
        for sentence in sorted(sentences)
    ]


def _fit(landmarks: list[str], signed_costs: dict[str, float]) -> ToxicityModel:
    """Fit the SVM from a mapping of sentence to misclassification cost (positive for toxic, negative for clean)."""
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(Words.of(landmarks)).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    sentences, costs = zip(*sorted(signed_costs.items()))
    features = np.ones((len(sentences), whitening.shape[1] + 1))
    for start in range(0, len(sentences), SENTENCES_PER_STEP):
        batch = slice(start, start + SENTENCES_PER_STEP)
        distinct_words = [
            dict.fromkeys(sentence.split()) for sentence in sentences[batch]
        ]
        kernel_matrix = kernel(
            Words.of([word for words in distinct_words for word in words])
        )
        features[batch, :-1] = (
            np.add.reduceat(kernel_matrix, run_starts(list(map(len, distinct_words))))
            @ whitening
        )
    weights = _solve_svm(features, np.sign(costs), np.abs(costs))
    return ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss with Newton's method (Keerthi and DeCoste, 2005) until convergence."""
    weights = np.zeros(features.shape[1])
    step_sizes = np.append(0, 0.7 ** np.arange(24))
    while True:
        violates_margin = labels * (features @ weights) < 1
        support = features[violates_margin] * np.sqrt(costs[violates_margin, None])
        targets = (labels * np.sqrt(costs))[violates_margin]
        newton_weights = np.linalg.solve(
            support.T @ support + np.eye(len(weights)), support.T @ targets
        )
        candidates = weights + step_sizes[:, None] * (newton_weights - weights)
        losses = (
            np.vecdot(candidates, candidates)
            + np.maximum(1 - labels * (candidates @ features.T), 0) ** 2 @ costs
        )
        weights = candidates[losses.argmin()]
        if losses.min() >= losses[0] * (1 - 1e-6):
            return weights
