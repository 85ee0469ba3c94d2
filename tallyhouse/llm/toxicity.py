"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. The
Nystrom method approximates it with explicit features from a few hundred landmark words, and a
linear SVM is trained on those features. A sentence's margin is then a sum over its words, so each
distinct word in a chunk is evaluated against the landmarks only once. Logistic regression
calibrates the margins into a document score.

Labels are document-level. Every sentence in a clean document is treated as clean. In a toxic
document, a sentence is treated as toxic if it contains one of the document's cue words: the words
most strongly associated with toxic documents.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    flatten,
    floor,
    least,
    length,
    lit,
    log,
    overlay,
    posexplode,
    row_number,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.learning import (
    Loss,
    vectors_to_matrix,
    matrix_to_vectors,
    fit_linear_model,
    stratified_sample,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from tallyhouse.llm.string_kernel import LandmarkKernel
from tallyhouse.llm.texts import (
    Words,
    to_list_array,
    to_string_array,
    counts_to_offsets,
    expand_group_indices,
    to_lowercase,
    make_text_udf,
)
from tallyhouse.runtime import checkpoint

# Larger chunks have fewer distinct words relative to their size.
CHUNK_BYTES = 7 * 1024 * 1024
FEATURE_CHUNK_BYTES = 64 * 1024
# Text without punctuation is split into a new sentence after this many words.
WORDS_PER_SENTENCE = 40
SENTENCE_END_PATTERN = r"""[.!?。！？]["')]*\s|\n"""
STEM_LENGTH = 5
CUES_PER_DOCUMENT = 5
MIN_RELATIVE_CUE_SCORE = 0.4
# Up to roughly this many words, text length does little to discount an isolated insult.
SHORT_TEXT_WORDS = 200
SVM_PENALTY = 0.05
OBFUSCATION_WEIGHT = 0.2
CALIBRATION_PENALTY = 0.3


@dataclass(frozen=True)
class Sentences:
    """A batch of dictionary-encoded texts, split into sentences.

    ``vocabulary[word]`` is the word sequence, ``bounds`` holds the word offsets of the sentences,
    and ``text_bounds`` holds the sentence offsets of the texts.
    """

    vocabulary: pa.Array
    word: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenize into lowercase alphanumeric words, merging s p a c e d letters into one word."""
        words = Words.of(to_lowercase(texts))
        is_single_char = words.ends - words.starts == 1
        is_text_start = np.zeros(len(words.starts) + 1, bool)
        is_text_start[words.bounds] = True
        starts = words.starts[
            is_text_start[:-1] | ~(is_single_char & np.roll(is_single_char, 1))
        ]
        # Tokens keep their trailing whitespace, which is needed to detect sentence boundaries.
        tokens = to_string_array(
            words.data, np.append(starts, len(words.data))
        ).dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            tokens.dictionary, r"[^\pL\pN]+", ""
        ).dictionary_encode()

        text_offsets = np.searchsorted(starts, words.offsets)
        is_sentence_end = pc.match_substring_regex(
            tokens.dictionary, SENTENCE_END_PATTERN
        ).to_numpy(False)
        is_boundary = np.append(True, is_sentence_end[token_ids])
        is_boundary[text_offsets] = True
        is_boundary[:-1] |= (
            expand_group_indices(np.diff(np.flatnonzero(is_boundary)))[1]
            % WORDS_PER_SENTENCE
            == 0
        )
        bounds = np.flatnonzero(is_boundary)
        word_ids = normalized.indices.to_numpy()[token_ids]
        return cls(
            normalized.dictionary,
            word_ids,
            bounds,
            np.searchsorted(bounds, text_offsets),
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per sentence, counting consecutive repeats of a word once."""
        is_run_start = self.word != np.roll(self.word, 1)
        is_run_start[self.bounds[:-1]] = True
        return np.add.reduceat(
            word_values[self.word[is_run_start]],
            counts_to_offsets(is_run_start)[self.bounds[:-1]],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with one coefficient per landmark, plus ``calibration`` weights for document scores."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    intercept: float
    calibration: np.ndarray | None = None

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and the toxic sentence count for each text."""
        sentences = Sentences.of(texts)
        word_scores = self.kernel.times(sentences.vocabulary, self.coefficients)
        margins = self.intercept + sentences.sums(word_scores)
        text_indices = expand_group_indices(np.diff(sentences.text_bounds))[0]
        # A margin of -1 is confidently clean and 1 confidently toxic. Clip at 2 because a sentence
        # may contain two insults.
        insult_counts = np.bincount(
            text_indices, np.clip((margins + 1) / 2, 0, 2), len(texts)
        )
        relative_length = (
            np.diff(sentences.bounds[sentences.text_bounds]) / SHORT_TEXT_WORDS
        )
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(insult_counts), np.log1p(relative_length)]
        )
        return features, np.bincount(text_indices[margins > 0], minlength=len(texts))

    def evidence(self, text: Column) -> Column:
        """Return an array column of the text's calibration features."""

        def extract_features(texts: pa.Array) -> dict:
            return {"inputs": matrix_to_vectors(self._evidence(texts)[0])}

        return make_text_udf(extract_features, "inputs array<float>", CHUNK_BYTES)(
            text
        )["inputs"]

    def predict(self, text: Column) -> Column:
        """Return a struct column with the text's ``score`` and ``toxic_sentences`` count."""

        def score_batch(texts: pa.Array) -> dict:
            features, toxic_counts = self._evidence(texts)
            has_words = features[:, -1] > 0
            scores = sigmoid(features @ self.calibration) * has_words
            return {"score": scores, "toxic_sentences": toxic_counts}

        return make_text_udf(
            score_batch, "score double, toxic_sentences bigint", CHUNK_BYTES
        )(text)


def _split_into_sentences(texts: pa.Array) -> dict:
    tokenized = Sentences.of(texts)
    sentences = to_list_array(
        tokenized.vocabulary.take(tokenized.word), tokenized.bounds
    )
    return {"sentences": to_list_array(sentences, tokenized.text_bounds)}


def _compute_log_likelihood_ratio(
    doc_words: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Compute the log-likelihood ratio of each ``key`` whose toxic rate exceeds ``base_rate``."""
    counts = doc_words.select("draw", "toxic", key).distinct().groupBy(key)
    counts = counts.agg(count_if("toxic").alias("toxic"), count("*").alias("all"))
    rate = col("toxic") / col("all")
    kl_divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    return counts.filter(rate > base_rate).select(
        key, (col("all") * kl_divergence).alias(f"by_{key}")
    )


def _extract_cue_words(tokenized_docs: DataFrame) -> DataFrame:
    """Return each toxic document's top ``word`` rows with a significant ``typicality`` score.

    The score includes the word's stem, so rare variants of an insult reinforce each other. Only
    words scoring close to the document's top word are kept, so near-duplicates of a document do
    not turn all of its words into cues.
    """
    word = explode(array_remove(array_distinct(flatten("sentences")), "")).alias("word")
    doc_words = tokenized_docs.select("draw", "toxic", word)
    doc_words = doc_words.withColumn("stem", substring("word", 1, STEM_LENGTH))
    toxic_count, total_count = doc_words.agg(count_if("toxic"), count("*")).first()
    base_rate = (toxic_count + 1) / (total_count + 2)
    scored = doc_words.filter("toxic").join(
        _compute_log_likelihood_ratio(doc_words, "word", base_rate), "word"
    )
    scored = scored.join(
        _compute_log_likelihood_ratio(doc_words, "stem", base_rate), "stem", "left"
    ).select(
        "draw", "word", (col("by_word") + zeroifnull("by_stem")).alias("typicality")
    )
    rank_window = Window.partitionBy("draw").orderBy(desc("typicality"), "word")
    is_top_word = (row_number().over(rank_window) <= CUES_PER_DOCUMENT) & (
        col("typicality")
        >= MIN_RELATIVE_CUE_SCORE * first("typicality").over(rank_window)
    )
    top_words = checkpoint(scored.withColumn("leads", is_top_word).filter("leads"))
    # No word is significant in a very small sample, so fall back to the highest-scoring words.
    max_score = top_words.agg(F.max("typicality")).scalar()
    threshold = least(
        lit(math.log(total_count + 1)), MIN_RELATIVE_CUE_SCORE * max_score
    )
    return top_words.filter(col("typicality") >= threshold).drop("leads")


def _obfuscate_if_cue(word: Column) -> Column:
    """Insert one letter into a cue word, deriving the letter and its position from a hash."""
    seed = F.abs(F.hash(word, "draw", "place").cast("bigint"))
    letter = substring(lit(ascii_lowercase), seed % 26 + 1, 1)
    position = (floor(seed / 26) % length(word) + 2).cast("int")
    return when(
        array_contains("cues", word), overlay(word, letter, position, 0)
    ).otherwise(word)


def _sample_training_sentences(
    tokenized_docs: DataFrame, cues: DataFrame, kernel: LandmarkKernel, limit: int
) -> DataFrame:
    """Sample at most ``limit`` sentences as ``text``, ``sign`` and ``weight`` rows.

    Four groups get equal quotas: toxic sentences, the same sentences with obfuscated cues, hard
    negatives (the clean sentences most similar to the landmarks), and random clean sentences.
    """
    sentences = tokenized_docs.select(
        "draw", "toxic", posexplode("sentences").alias("place", "words")
    )
    sentences = sentences.withColumn("text", array_join("words", " "))
    random_order = xxhash64("draw", "place")
    cues_by_doc = cues.groupBy("draw").agg(collect_list("word").alias("cues"))
    toxic = sentences.filter("toxic").join(cues_by_doc, "draw")
    toxic = (
        toxic.filter(arrays_overlap("words", "cues"))
        .orderBy(random_order)
        .limit(limit // 4)
    )
    obfuscated_words = transform("words", _obfuscate_if_cue)

    def compute_similarity(texts: pa.Array) -> dict:
        return {
            "likeness": _compute_kernel_features(texts, kernel, np.ones(kernel.size))
        }

    similarity = make_text_udf(compute_similarity, "likeness double", CHUNK_BYTES)(
        "text"
    )["likeness"]
    clean = sentences.filter(~col("toxic"))
    hard_negatives = clean.withColumn("likeness", similarity).orderBy(
        desc("likeness"), random_order
    )
    samples = (
        toxic.select("text", lit(1.0), lit(1.0)),
        toxic.select(
            array_join(obfuscated_words, " "), lit(1.0), lit(OBFUSCATION_WEIGHT)
        ),
        hard_negatives.limit(limit // 4).select("text", lit(-1.0), lit(1.0)),
        clean.orderBy(random_order)
        .limit(limit // 4)
        .select("text", lit(-1.0), lit(1.0)),
    )
    return reduce(DataFrame.union, samples).toDF("text", "sign", "weight")


def _compute_kernel_features(
    texts: pa.Array, kernel: LandmarkKernel, projection: np.ndarray
) -> np.ndarray:
    """Compute the text-to-landmark kernel times ``projection``, treating each text as one sentence."""
    sentences = Sentences.of(texts)
    features = np.zeros((len(texts), *projection.shape[1:]))
    text_indices = expand_group_indices(np.diff(sentences.text_bounds))[0]
    np.add.at(
        features,
        text_indices,
        sentences.sums(kernel.times(sentences.vocabulary, projection)),
    )
    return features


def fit_sentence_classifier(sentences: DataFrame, landmarks: pa.Array) -> ToxicityModel:
    """Train the SVM on a bounded set of sentences with ``text``, ``sign`` and ``weight`` columns."""
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.times(landmarks, np.eye(kernel.size))
    )
    projection = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-6))

    def embed(texts: pa.Array) -> dict:
        features = _compute_kernel_features(texts, kernel, projection)
        return {
            "features": matrix_to_vectors(
                np.pad(features, ((0, 0), (0, 1)), constant_values=1)
            )
        }

    features = make_text_udf(embed, "features array<float>", FEATURE_CHUNK_BYTES)(
        "text"
    )
    examples = sentences.select(
        xxhash64("text", "sign", "weight").alias("order"),
        "sign",
        "weight",
        features["features"].alias("features"),
    )
    coefficients = _fit_coefficients(examples, squared_hinge_loss, SVM_PENALTY)
    return ToxicityModel(kernel, projection @ coefficients[:-1], coefficients[-1])


def _fit_coefficients(examples: DataFrame, loss: Loss, penalty: float) -> np.ndarray:
    table = examples.toArrow().sort_by("order")
    signs = table["sign"].to_numpy()[:, None]
    weights = table["weight"].to_numpy()
    return fit_linear_model(
        vectors_to_matrix(table["features"]), signs, weights, loss, penalty
    )[:, 0]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_sentences: int = 24_000,
    max_landmarks: int = 256,
) -> ToxicityModel:
    """Train on at most ``max_sentences`` sentences from at most ``max_documents`` documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean); nulls are ignored. Labelled
    sentences can be passed as single-sentence documents. The most frequent cue words become the
    landmarks. If there are no cues or a class is missing, the model scores every text as 0.
    """
    sample = stratified_sample(documents, labels, max_documents)
    sample = sample.withColumn("toxic", col("label") == 1)
    sentences = make_text_udf(_split_into_sentences, "sentences array<array<string>>")(
        "text"
    )["sentences"]
    deduplicated = sample.groupBy("text", "toxic").agg(F.min("draw").alias("draw"))
    tokenized_docs = checkpoint(
        deduplicated.select("draw", "toxic", sentences.alias("sentences"))
    )
    cues = _extract_cue_words(tokenized_docs)
    ranked_cues = cues.groupBy("word").count().orderBy(desc("count"), "word")
    landmarks = ranked_cues.limit(max_landmarks).toArrow()["word"].combine_chunks()
    kernel = LandmarkKernel(landmarks)
    if not len(landmarks) or sample.filter(~col("toxic")).isEmpty():
        return ToxicityModel(
            kernel, np.zeros(kernel.size), -1.0, np.array([-np.inf, 0, 0])
        )

    model = fit_sentence_classifier(
        _sample_training_sentences(tokenized_docs, cues, kernel, max_sentences),
        landmarks,
    )
    examples = sample.select(
        col("draw").alias("order"),
        when(col("toxic"), 1.0).otherwise(-1.0).alias("sign"),
        "weight",
        model.evidence(col("text")).alias("features"),
    )
    return replace(
        model,
        calibration=_fit_coefficients(examples, logistic_loss, CALIBRATION_PENALTY),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``toxic_sentences`` count for each row.

    Null, empty or blank text scores 0. The score depends only on the text, so null and duplicate
    ids have no effect.
    """
    prediction = model.predict(col("text")).alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")
