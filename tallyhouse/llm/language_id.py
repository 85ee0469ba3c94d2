"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a binary logistic classifier trained on hashed
n-grams. Codewords differ in half their bits, so a few misclassified bits do not change the result.

Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): the distance to a codeword is the sum
of the classifiers' losses against its bits, each weighted by that classifier's accuracy on that
language. The nearest codeword is predicted, and a text is ambiguous if the runner-up is almost as
close.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.learning import (
    vectors_to_matrix,
    matrix_to_vectors,
    fit_linear_model,
    stratified_sample,
    logistic_loss,
)
from tallyhouse.llm.texts import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    to_lowercase,
    make_text_udf,
)

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 12
TEXTS_PER_CHUNK = 256
L2_PENALTY = 0.01
# Up to this many languages, use an exhaustive code with one classifier per binary split.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
# Translation table that replaces non-letter ASCII bytes with spaces.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language; any two differ in at least half their bits."""
    if num_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = 2 ** np.arange(num_languages) // 2
    else:
        rows = np.arange(num_languages)
    # Codewords are rows of a Hadamard matrix without its constant column.
    columns = np.arange(1, 2 ** int(rows.max(initial=0)).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(rows[:, None] & columns) % 2)


def compute_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return L2-normalised, log-scaled counts of each text's hashed 1- to 4-byte n-grams.

    N-grams span at most one word and its surrounding spaces, so punctuation has no effect.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", to_lowercase(texts), " ", "")
    )
    letters = data.translate(LETTERS_ONLY_TABLE) + b"   "
    four_grams = np.ndarray(len(data), "<u4", letters, strides=(1,)).copy()
    is_letter_0, is_letter_1, is_letter_2 = (
        np.frombuffer(letters, "S1", len(data), n) != b" " for n in range(3)
    )
    row_offsets = np.repeat(np.arange(len(texts)) << BUCKET_BITS, np.diff(offsets))
    counts = np.zeros(len(texts) << BUCKET_BITS, np.float32)
    for length, in_word in enumerate(
        [
            is_letter_0,
            is_letter_0 | is_letter_1,
            is_letter_1,
            is_letter_1 & is_letter_2,
        ],
        start=1,
    ):
        bucket = ((four_grams & (256**length - 1)) * (GOLDEN_RATIO_64 >> 32)) >> (
            32 - BUCKET_BITS
        )
        counts += np.bincount(row_offsets + bucket, in_word, len(counts))
    log_counts = np.log1p(counts).reshape(len(texts), -1)
    return log_counts / np.maximum(np.linalg.norm(log_counts, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageIdModel:
    """ECOC model with a ``coefficients`` column per bit and a ``trust`` weight row per language."""

    languages: tuple[str, ...]
    coefficients: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities, highest for the nearest codeword."""
        codewords = build_codewords(len(self.languages))
        distances = logistic_loss(margins)[0] @ (self.trust * (codewords > 0)).T
        distances += logistic_loss(-margins)[0] @ (self.trust * (codewords < 0)).T
        # Two codewords differ in half their bits, so twice the gap in distance is a mean log-odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, text: Column, min_lead: float) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``ambiguous``."""

        def predict_batch(texts: pa.Array) -> dict:
            scores = self.decode(compute_ngram_features(texts) @ self.coefficients)
            second_best, best = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
            predictions = pa.array(self.languages).take(scores.argmax(axis=1))
            has_letters = pc.match_substring_regex(texts, r"\p{L}")
            return {
                "lang_pred": pc.if_else(
                    has_letters, predictions, UNDETERMINED_LANGUAGE
                ),
                "score": pc.if_else(has_letters, best, 0.0),
                "ambiguous": pc.if_else(
                    has_letters, best - second_best < min_lead, True
                ),
            }

        schema = "lang_pred string, score double, ambiguous boolean"
        return make_text_udf(predict_batch, schema, max_rows=TEXTS_PER_CHUNK)(text)


def fit_language_id_model(
    documents: DataFrame, max_documents: int = 3_000
) -> LanguageIdModel:
    """Train a model to predict ``lang`` from a sample of at most ``max_documents`` documents.

    The limit is split equally among languages, so raise it if there are many; each document takes
    16 KB of memory. Rows with a null id or ``lang`` are ignored. Without training data, the model's
    only language is ``und``.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    features_col = make_text_udf(
        lambda texts: {"profile": matrix_to_vectors(compute_ngram_features(texts))},
        "profile array<float>",
        max_rows=TEXTS_PER_CHUNK,
    )("text")["profile"]
    sample = stratified_sample(documents, labels, max_documents)
    examples = (
        sample.select("draw", "label", features_col.alias("profile"))
        .toArrow()
        .sort_by("draw")
    )
    class_names, class_idx, class_counts = np.unique(
        examples["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(class_names) < 2:
        languages = tuple(class_names) or (UNDETERMINED_LANGUAGE,)
        return LanguageIdModel(
            languages, np.zeros((2**BUCKET_BITS, 0)), np.zeros((1, 0))
        )

    features = vectors_to_matrix(examples["profile"])
    targets = build_codewords(len(class_names))[class_idx]
    sample_weights = class_counts.mean() / class_counts[class_idx]
    coefficients = fit_linear_model(
        features, targets, sample_weights, logistic_loss, L2_PENALTY
    )
    correct_counts = np.ones((len(class_names), targets.shape[1]))
    np.add.at(
        correct_counts,
        class_idx,
        targets * (features @ coefficients.astype(np.float32)) > 0,
    )
    return LanguageIdModel(
        tuple(class_names),
        coefficients,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdModel, min_lead: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    A text is ambiguous if the top score exceeds the runner-up by less than ``min_lead``. Ties are
    broken alphabetically. A null text or one with no letters is ``und`` and ambiguous, with score
    0. Predictions depend only on the text, so null and duplicate ids have no effect.
    """
    prediction = model.predict(col("text"), min_lead).alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_ambiguous_language(
    documents: DataFrame, model: LanguageIdModel, min_lead: float = 0.1
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, leaving the rest unchanged."""
    return documents.filter(~model.predict(col("text"), min_lead)["ambiguous"])
