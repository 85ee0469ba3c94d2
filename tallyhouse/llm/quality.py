"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score depends on its own features and those of the
previous and next lines, and a learned coupling weight favours runs of the same label. The
forward-backward algorithm gives each line's marginal probability of being good, and the document
score is the length-weighted mean of these probabilities.

Training labels are per document, and lines inherit them. A single-document chain would contain no
label transitions, so training chains concatenate the lines of several documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tallyhouse.llm.learning import (
    vectors_to_matrix,
    matrix_to_vectors,
    stratified_sample,
    minimize_lbfgs,
    sigmoid,
)
from tallyhouse.llm.texts import (
    Words,
    to_list_array,
    counts_to_offsets,
    expand_group_indices,
    mix64,
    make_text_udf,
    sanitize_utf8,
)

L2_PENALTY = 0.1
DOCUMENTS_PER_CHAIN = 2
# Longer training documents are split across chains to keep each optimizer iteration fast.
LINES_PER_CHAIN = 50
CHUNK_BYTES = 256 * 1024

# ASCII character classes whose frequencies are line features. All other bytes form one extra class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".!?",
    ",;:'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHARACTER_CLASS = bytes(
    next((i for i, chars in enumerate(CHARACTER_CLASSES, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)


def _is_duplicate_in_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the 64-bit values that already occurred earlier in their group."""
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.unique(mix64(values) + group_ids.view(np.uint64), return_index=True)[1]
    ] = False
    return is_duplicate


def extract_line_features(lines: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    """Return language-agnostic features, one row per line; ``doc_idx`` groups lines by document."""
    words = Words.of(lines)
    byte_counts = np.diff(words.offsets)
    word_counts = words.counts
    class_ids = np.frombuffer(words.data.translate(_BYTE_TO_CHARACTER_CLASS), np.uint8)
    num_classes = len(CHARACTER_CLASSES) + 1
    flat_idx = np.repeat(num_classes * np.arange(len(lines)), byte_counts) + class_ids
    class_counts = np.bincount(flat_idx, minlength=num_classes * len(lines)).reshape(
        -1, num_classes
    )

    (line_idx, word_pos), hashes, word_lengths = (
        expand_group_indices(word_counts),
        words.hashes(),
        words.ends - words.starts,
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, len(lines)) / np.maximum(word_counts, 1)

    features = np.array(
        [
            *(class_counts.T / np.maximum(byte_counts, 1)),
            np.log1p(byte_counts) / 8,
            1 / (1 + word_counts),
            mean_per_line(np.minimum(word_lengths, 20) / 10),
            mean_per_line(word_lengths == 1),
            mean_per_line(word_lengths <= 3),
            mean_per_line((hashes == np.roll(hashes, 1)) & (word_pos > 0)),
            mean_per_line(_is_duplicate_in_group(hashes, line_idx)),
            _is_duplicate_in_group(
                lines.dictionary_encode().indices.to_numpy().astype(np.uint64), doc_idx
            ),
            pc.match_substring_regex(lines, r"^\s*\p{Lu}").to_numpy(False),
            pc.match_substring_regex(lines, r"""[.!?。！？]["')]*\s*$""").to_numpy(
                False
            ),
        ],
        np.float32,
    ).T
    return np.hstack(
        [np.ones((len(lines), 1), np.float32), features, np.sqrt(features)]
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and the line count of each text."""
    line_lists = pc.split_pattern(sanitize_utf8(texts), "\n")
    return line_lists.flatten(), line_lists.value_lengths().to_numpy()


class ChainBatch:
    """A batch of consecutive line chains with the given lengths, vectorized across chains."""

    def __init__(self, lengths: np.ndarray):
        _, positions = expand_group_indices(lengths)
        order = np.argsort(positions, kind="stable")
        self._steps = np.split(order, np.cumsum(np.bincount(positions))[:-1])[1:]
        self.later = np.flatnonzero(positions > 0)

    def evidence(self, features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return unary log-odds; coefficient columns weight the current, previous and next line."""
        logits, prev_logits, next_logits = (features @ coefficients).T
        logits[self.later] += prev_logits[self.later - 1]
        logits[self.later - 1] += next_logits[self.later]
        return logits

    def messages(
        self, evidence: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages for each line, as log-odds."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, log_odds + coupling) - np.logaddexp(
                coupling, log_odds
            )

        forward, backward = np.zeros((2, len(evidence)))
        for idx in self._steps:
            forward[idx] = propagate(forward[idx - 1] + evidence[idx - 1])
        for idx in reversed(self._steps):
            backward[idx - 1] = propagate(backward[idx] + evidence[idx])
        return forward, backward


@dataclass(frozen=True)
class LineModel:
    """A binary linear-chain CRF over lines.

    The score of a label sequence is the sum of the unary log-odds of its good lines, plus
    ``coupling`` for each pair of adjacent lines with the same label.
    """

    coefficients: np.ndarray
    coupling: float

    @classmethod
    def of(cls, parameters: np.ndarray) -> "LineModel":
        """Build a model from a flat vector of row-major coefficients followed by the coupling."""
        return cls(parameters[:-1].reshape(-1, 3), parameters[-1])

    def marginals(self, features: np.ndarray, chains: ChainBatch) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        evidence = chains.evidence(features, self.coefficients)
        return sigmoid(evidence + sum(chains.messages(evidence, self.coupling)))

    def loss(
        self, features: np.ndarray, chains: ChainBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient, in the layout used by ``of``."""
        evidence = chains.evidence(features, self.coefficients)
        non_first = chains.later
        forward, backward = chains.messages(evidence, self.coupling)
        alpha = (forward + evidence)[non_first - 1]
        beta = (backward + evidence)[non_first]
        num_agreements = np.sum(labels[non_first] == labels[non_first - 1])
        next_coupling = np.zeros(len(labels))
        next_coupling[non_first - 1] = self.coupling
        log_partition = np.logaddexp(next_coupling, forward + evidence).sum()

        errors = np.zeros((len(labels), 3))
        errors[:, 0] = sigmoid(forward + evidence + backward) - labels
        errors[non_first - 1, 1], errors[non_first, 2] = (
            errors[non_first, 0],
            errors[non_first - 1, 0],
        )
        agreement_logits = (
            self.coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
        )
        gradient = np.append(
            features.T @ errors, sigmoid(agreement_logits).sum() - num_agreements
        )
        return (
            log_partition - labels @ evidence - self.coupling * num_agreements,
            gradient,
        )

    def predict(self, text: Column) -> Column:
        """Return a struct column with the text's ``score`` and ``line_scores``."""

        def score_batch(texts: pa.Array) -> dict:
            lines, counts = _split_lines(texts)
            doc_idx = expand_group_indices(counts)[0]
            lengths = pc.utf8_length(pc.utf8_trim_whitespace(lines))
            probs = self.marginals(
                extract_line_features(lines, doc_idx), ChainBatch(counts)
            )
            scores = np.bincount(doc_idx, probs * lengths) / np.maximum(
                np.bincount(doc_idx, lengths), 1
            )
            return {
                "score": scores,
                "line_scores": to_list_array(probs, counts_to_offsets(counts)),
            }

        return make_text_udf(
            score_batch, "score double, line_scores array<double>", CHUNK_BYTES
        )(text)


def _featurize_lines(texts: pa.Array) -> dict:
    lines, counts = _split_lines(texts)
    vectors = matrix_to_vectors(
        extract_line_features(lines, expand_group_indices(counts)[0])
    )
    return {"lines": to_list_array(vectors, counts_to_offsets(counts))}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
) -> LineModel:
    """Fit the CRF on up to ``max_lines`` lines from up to ``max_documents`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for good, 0 for bad); nulls are ignored.
    If there is no training data, the returned model scores every line 0.5.
    """
    sample_df = stratified_sample(documents, labels, max_documents)
    features_col = make_text_udf(
        _featurize_lines, "lines array<array<float>>", CHUNK_BYTES
    )("text")
    lines = sample_df.select(
        "draw", "label", posexplode(features_col["lines"]).alias("line", "shape")
    )
    lines = lines.orderBy("draw", "line").limit(max_lines).toArrow()
    if not len(lines):
        num_features = extract_line_features(pa.array([""]), np.zeros(1, int)).shape[1]
        return LineModel(np.zeros((num_features, 3)), 0.0)

    features = vectors_to_matrix(lines["shape"]).astype(float)
    line_pos = lines["line"].to_numpy()
    targets = (lines["label"].to_numpy() == 1).astype(float)
    continues_chain = (line_pos == 0) & (
        (np.cumsum(line_pos == 0) - 1) % DOCUMENTS_PER_CHAIN > 0
    )
    chain_starts = np.flatnonzero((line_pos % LINES_PER_CHAIN == 0) & ~continues_chain)
    chains = ChainBatch(np.diff(chain_starts, append=len(line_pos)))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LineModel.of(parameters).loss(features, chains, targets)
        return (
            loss + L2_PENALTY * (parameters @ parameters) / 2,
            gradient + L2_PENALTY * parameters,
        )

    return LineModel.of(minimize_lbfgs(objective, 3 * features.shape[1] + 1))


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` between 0 and 1, and ``line_scores`` for every input row.

    Blank lines have zero weight, and null, empty or blank texts score 0. Scores depend only on the
    text, so null and duplicate ids have no effect.
    """
    prediction = model.predict(col("text")).alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")
