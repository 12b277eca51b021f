"""Detect licence notices in documents with a trained paragraph classifier.

Logistic regression on word unigrams and bigrams classifies each paragraph as a licence family, an
unknown licence or no licence. Its probabilities are calibrated on held-out examples. A family is
reported only if the paragraph is also similar to one of that family's templates.
"""

import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from deedmill.functions.batches import list_offsets, list_parent_indices
from deedmill.llm.arrays import SortedHashes, distinct, run_starts
from deedmill.llm.documents import Columns, compute_text_features
from deedmill.llm.license_templates import (
    CLAUSES,
    MENTIONS,
    NAMES,
    NO_LICENSE,
    NOTICES,
    OTHER_NAMES,
    PREAMBLES,
    PROPRIETARY,
    UNKNOWN,
)
from deedmill.llm.optimizer import Adam, log_sum_exp, softmax
from deedmill.llm.words import Words, build_word_byte_table

# A paragraph ends at an empty line, or at a line break that ends a sentence.
PARAGRAPH_END = r"[.!?]\s*\n|\n\s*\n"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6
BACKGROUND_PARAGRAPHS = 1_000
BACKGROUND_PARAGRAPH_BYTES = 10_000

# A paragraph with none of these keywords is treated as prose, unless it matches a template.
_LEGAL_WORDS = (
    r"(?i)licen[cs]|right|permi|distribut|domain|prohibit|warrant|\bunder\b|governed"
)
_WORD = rb"[a-z0-9]+"
_WORD_BYTES = build_word_byte_table(_WORD)
_EXAMPLES_PER_CLASS = 160
_STEPS = 120
_PENALTY = 1e-4
_NOTICES_SCHEMA = (
    "notices array<struct<paragraph int, family string, predicted string, probability double,"
    " similarity double>>"
)

# A (paragraph, class label) pair.
Example = tuple[str, str]
_Bigrams = frozenset[tuple[bytes, bytes]]


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier. `weights` has one row per `vocabulary` n-gram and a final bias row."""

    classes: list[str]
    vocabulary: SortedHashes
    weights: np.ndarray
    templates: dict[str, list[tuple[bytes, _Bigrams]]]

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        rows, features = _extract_features(paragraphs, self.vocabulary)
        return softmax(_segment_sum(rows, self.weights[features], len(paragraphs)))

    def similarity(self, paragraph: bytes, family: str) -> float:
        """Return the highest fraction of a template's bigrams found in the paragraph.

        A template with a licence name only counts if the paragraph contains that name.
        """
        words = _words(paragraph)
        phrase = _to_padded_phrase(words)
        bigrams = frozenset(pairwise(words))
        templates = self.templates.get(family, ())
        overlaps = (
            len(bigrams & template) / len(template)
            for name, template in templates
            if name in phrase
        )
        return max(overlaps, default=0.0)

    def notices(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's notices: paragraphs more likely than not to declare a licence."""
        split_texts = pc.split_pattern_regex(
            texts.cast(pa.binary()).fill_null(b""), PARAGRAPH_END
        )
        paragraphs = split_texts.flatten()
        text_indices = list_parent_indices(split_texts)
        offsets = list_offsets(split_texts)
        probabilities = self.probabilities(paragraphs)
        notices_by_text = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(probabilities[:, 0] < 0.5).tolist():
            best_class = 1 + probabilities[row, 1:].argmax()
            predicted = self.classes[best_class]
            probability = float(probabilities[row, best_class])
            paragraph = paragraphs[row].as_py()
            similarity = self.similarity(paragraph, predicted)
            is_confirmed = (
                probability >= MIN_PROBABILITY and similarity >= MIN_SIMILARITY
            )
            if is_confirmed or re.search(_LEGAL_WORDS.encode(), paragraph):
                paragraph_index = row - offsets[text_indices[row]]
                family = predicted if is_confirmed else UNKNOWN
                notices_by_text[text_indices[row]].append(
                    (paragraph_index, family, predicted, probability, similarity)
                )
        return notices_by_text


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's `doc_id`, primary `license`, licence `families` and detected `notices`.

    Every paragraph of the text is classified. A notice holds the `paragraph` index, the
    `predicted` class and its `probability`, the `similarity` to that class's templates, and a
    `family`: the prediction if both scores meet their thresholds, otherwise `unknown`. The primary
    licence is chosen by ranking open licences first, then `proprietary`, then `unknown`, with ties
    broken by probability. It is `none` for texts without a notice, including empty texts.
    """

    def detect_notices(texts: pa.Array) -> Columns:
        return {"notices": model.notices(texts)}

    ranking_keys = transform(
        "notices",
        lambda notice: struct(
            notice["family"] != UNKNOWN,
            notice["family"] != PROPRIETARY,
            notice["probability"],
            notice["family"].alias("family"),
        ),
    )
    return compute_text_features(
        docs.select("doc_id", "text"), detect_notices, _NOTICES_SCHEMA
    ).select(
        "doc_id",
        coalesce(array_max(ranking_keys)["family"], lit(NO_LICENSE)).alias("license"),
        sort_array(array_distinct("notices.family")).alias("families"),
        "notices",
    )


def sample_background_examples(
    docs: DataFrame, limit: int = BACKGROUND_PARAGRAPHS
) -> list[Example]:
    """Sample up to `limit` corpus paragraphs without legal keywords as negative examples.

    The sample is deterministic and excludes paragraphs longer than BACKGROUND_PARAGRAPH_BYTES.
    """
    sample_modulus = max(1, docs.count() // limit)
    paragraphs = (
        docs.filter(pmod(xxhash64("doc_id", "text"), lit(sample_modulus)) == 0)
        .select(explode(split("text", PARAGRAPH_END)).alias("paragraph"))
        .filter(octet_length("paragraph") <= BACKGROUND_PARAGRAPH_BYTES)
        .filter(~col("paragraph").rlike(_LEGAL_WORDS))
    )
    sampled = paragraphs.distinct().orderBy(xxhash64("paragraph")).limit(limit)
    return [(row.paragraph, NO_LICENSE) for row in sampled.collect()]


def fit_license_model(
    extra_examples: Iterable[Example] = (), seed: int = 0
) -> LicenseModel:
    """Train the classifier on augmented built-in templates and any extra labelled paragraphs.

    Every fifth example is held out to calibrate the probabilities by temperature scaling.
    """
    rng = random.Random(seed)
    extra_examples = list(extra_examples)
    background_texts = [text for text, label in extra_examples if label == NO_LICENSE]
    class_paragraphs = _build_class_paragraphs()
    examples = extra_examples + [
        (_augment_text(texts[n % len(texts)], label, background_texts, rng), label)
        for label, texts in class_paragraphs.items()
        for n in range(_EXAMPLES_PER_CLASS)
    ]
    rng.shuffle(examples)
    classes = [NO_LICENSE, *sorted({label for _, label in examples} - {NO_LICENSE})]
    labels = np.array([classes.index(label) for _, label in examples])

    # Restrict features to licence-related n-grams so unrelated words cannot outweigh a notice.
    vocabulary_texts = [text for texts in class_paragraphs.values() for text in texts]
    vocabulary_texts += [_to_british_spelling(text) for text in vocabulary_texts]
    vocabulary_texts += [text for text, label in extra_examples if label != NO_LICENSE]
    vocabulary = SortedHashes(distinct(_hash_ngrams(pa.array(vocabulary_texts))[1]))

    paragraphs = pa.array([text for text, _ in examples])
    is_held_out = np.arange(len(examples)) % 5 == 0
    weights = _fit_logistic_regression(
        paragraphs.filter(~is_held_out), labels[~is_held_out], vocabulary, len(classes)
    )
    rows, features = _extract_features(paragraphs.filter(is_held_out), vocabulary)
    logits = _segment_sum(rows, weights[features], is_held_out.sum())
    weights /= _fit_temperature(logits, labels[is_held_out])
    return LicenseModel(classes, vocabulary, weights, _build_template_bigrams())


def _build_class_paragraphs() -> dict[str, list[str]]:
    """Return the built-in paragraphs by class, oversampling clauses to balance the notices."""
    class_paragraphs = {NO_LICENSE: [*MENTIONS, PREAMBLES[0], ""]}
    for family, names in {**NAMES, UNKNOWN: OTHER_NAMES}.items():
        class_paragraphs[family] = [
            notice.format(name) for notice, name in product(NOTICES, names)
        ]
    for family, clauses in CLAUSES.items():
        class_paragraphs[family] = class_paragraphs.get(family, []) + len(
            NOTICES
        ) * list(clauses)
    return class_paragraphs


def _build_template_bigrams() -> dict[str, list[tuple[bytes, _Bigrams]]]:
    """Return each family's templates as (required licence name, bigrams) pairs."""
    template_texts = [
        (family, name, notice.format(name))
        for family, names in NAMES.items()
        for notice, name in product(NOTICES, names)
    ]
    template_texts += [
        (family, "", clause)
        for family, clauses in CLAUSES.items()
        for clause in clauses
    ]
    templates = {}
    for family, name, text in template_texts:
        normalized_name = _to_padded_phrase(
            _words(re.sub("^(the|an?) ", "", name).encode())
        )
        bigrams = frozenset(pairwise(_words(text.encode())))
        templates.setdefault(family, []).append((normalized_name, bigrams))
    return templates


def _augment_text(
    text: str, label: str, background_texts: Sequence[str], rng: random.Random
) -> str:
    """Randomly apply British spelling, drop a word, and add a preamble or background text."""
    words = (_to_british_spelling(text) if rng.random() < 0.2 else text).split()
    if len(words) > 8 and rng.random() < 0.4:
        del words[rng.randrange(len(words) // 2)]
    if label != NO_LICENSE and rng.random() < 0.25:
        words.insert(0, rng.choice(PREAMBLES))
    if background_texts and rng.random() < 0.3:
        words.insert(rng.choice([0, len(words)]), rng.choice(background_texts))
    return " ".join(words)


def _to_british_spelling(text: str) -> str:
    return re.sub(r"icense\b", "icence", text)


def _words(text: bytes) -> list[bytes]:
    return re.findall(_WORD, text.lower().replace(b"licence", b"license"))


def _to_padded_phrase(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every unigram and bigram, as parallel arrays."""
    words = Words(paragraphs, _WORD_BYTES, lower=True)
    bigram_starts = words.window_starts(2)
    rows = np.concatenate([words.owners, words.owners[bigram_starts]])
    return rows, np.concatenate([words.hashes, words.gram_hashes(2)[bigram_starts]])


def _extract_features(
    paragraphs: pa.Array, vocabulary: SortedHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of the binary feature matrix, sorted by row.

    The last column is the bias feature, which is 1 in every row.
    """
    rows, hashes = _hash_ngrams(paragraphs)
    features = vocabulary.find(hashes)
    bias_index = len(vocabulary)
    in_vocab = np.flatnonzero(features < bias_index)
    packed_coords = [
        rows[in_vocab] << 32 | features[in_vocab],
        np.arange(len(paragraphs)) << 32 | bias_index,
    ]
    unique_coords = distinct(np.concatenate(packed_coords))
    return unique_coords >> 32, unique_coords & 0xFFFFFFFF


def _segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum the rows of `values` by segment. IDs must be sorted and less than `num_segments`."""
    starts = np.flatnonzero(run_starts(segment_ids))
    sums = np.zeros((num_segments, values.shape[1]), dtype=values.dtype)
    sums[segment_ids[starts]] = np.add.reduceat(values, starts)
    return sums


def _fit_logistic_regression(
    paragraphs: pa.Array, labels: np.ndarray, vocabulary: SortedHashes, num_classes: int
) -> np.ndarray:
    """Fit multinomial logistic regression with a small L2 penalty and return the weights."""
    rows, features = _extract_features(paragraphs, vocabulary)
    feature_order = np.argsort(features, kind="stable")
    weights = np.zeros((len(vocabulary) + 1, num_classes), dtype=np.float32)
    optimizer = Adam(weights)
    for step in range(_STEPS):
        errors = softmax(_segment_sum(rows, weights[features], len(labels)))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = _segment_sum(
            features[feature_order], errors[rows[feature_order]], len(weights)
        )
        optimizer.step(
            gradient / len(labels) + _PENALTY * weights, 0.3 * (1 - step / _STEPS)
        )
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax temperature that minimizes the labels' negative log-likelihood."""

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (log_sum_exp(scaled) - scaled[np.arange(len(labels)), labels]).mean()

    return min(np.geomspace(0.5, 4, 25).tolist(), key=loss)
