"""Score texts with a log-bilinear language model trained by noise-contrastive estimation (NCE).

The context symbols' embeddings are multiplied by per-position matrices and summed into a predicted
vector. Its dot product with a symbol's output embedding measures how much more likely the symbol
is in this context than overall. Training only distinguishes real symbols from noise, so it needs
no sum over the vocabulary. Scoring does compute that sum, with batched matrix multiplications, so
its probabilities are normalized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from deedmill.llm.arrays import distinct, group_chunks
from deedmill.llm.documents import Columns, compute_text_features
from deedmill.llm.lexicon import (
    END,
    RESIDENT_WORDS,
    SMOOTHING,
    WORD_TOTALS_SCHEMA,
    Lexicon,
    count_words,
    histories,
    with_rare_counts,
)
from deedmill.llm.optimizer import Adam, log_sum_exp, sigmoid
from deedmill.llm.words import Words
from deedmill.workspace import materialize, scratch_tables

_SHUFFLE_BUFFER_TOKENS = 1 << 21
_CONTEXTS_PER_MATMUL = 64
_MAX_CONTEXTS = 1 << 25


@dataclass(frozen=True)
class Settings:
    """Model size and training hyperparameters.

    Each of the `phases` trains on a subset of the texts, in parallel across tasks, and then
    averages the tasks' parameters. Together the phases run one epoch, or up to `max_epochs` if
    that is needed to process `min_visits` tokens.
    """

    symbols: int = 1536
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    batch_groups: int = 32
    group_tokens: int = 32
    phases: int = 4
    min_visits: int = 4_000_000
    max_epochs: int = 8
    learning_rate: float = 0.03
    prior_precision: float = 3.0
    resident_words: int = RESIDENT_WORDS
    seed: int = 0


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model over symbols. `noise` is their unigram distribution."""

    settings: Settings
    noise: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, settings: Settings, masses: np.ndarray) -> "LogBilinear":
        dim = settings.dimensions
        num_parameters = len(masses) * (2 * dim + 1) + settings.context * dim * dim
        parameters = (
            np.random.default_rng(settings.seed)
            .normal(0, 0.1, num_parameters)
            .astype(np.float32)
        )
        parameters[-len(masses) :] = 0
        return cls(settings, masses / masses.sum(), parameters)

    def parts(self, values: np.ndarray) -> list[np.ndarray]:
        """View a flat array as input and output embeddings, position matrices and biases."""
        num_symbols = len(self.noise)
        vectors = values[:-num_symbols].reshape(-1, self.settings.dimensions)
        return [
            vectors[:num_symbols],
            vectors[num_symbols : 2 * num_symbols],
            vectors[2 * num_symbols :],
            values[-num_symbols:],
        ]

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss.

        The targets are split into equal-sized groups, each sharing one row of `noise` symbols.
        """
        input_emb, output_emb, position_weights, biases = self.parts(self.parameters)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_emb @ position_weights
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        log_noise_ratio = math.log(noise.shape[1])
        target_error = (
            sigmoid(
                np.einsum("td,td->t", predicted, target_emb)
                + biases[targets]
                - log_noise_ratio
            )
            - 1
        )
        noise_error = sigmoid(
            grouped @ noise_emb.swapaxes(1, 2)
            + (biases[noise] - log_noise_ratio)[:, None]
        )
        predicted_grad = target_error[:, None] * target_emb + (
            noise_error @ noise_emb
        ).reshape(target_emb.shape)

        gradient = np.zeros_like(self.parameters)
        input_grad, output_grad, position_grad, bias_grad = self.parts(gradient)
        _scatter_add(input_grad, contexts, predicted_grad @ position_weights.T)
        _scatter_add(output_grad, targets, target_error[:, None] * predicted)
        _scatter_add(output_grad, noise, noise_error.swapaxes(1, 2) @ grouped)
        position_grad += context_emb.T @ predicted_grad
        np.add.at(bias_grad, targets, target_error)
        np.add.at(bias_grad, noise.ravel(), noise_error.sum(axis=1).ravel())
        return gradient / len(targets)

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Score the symbols of complete texts, caching each context's normalizer on first use."""
        input_emb, output_emb, position_weights, biases = self.parts(self.parameters)
        offsets = (biases + np.log(self.noise)).astype(np.float32)
        shape = self._normalizers.shape
        normalizers = self._normalizers.ravel()

        def predict(lags: list[np.ndarray]) -> np.ndarray:
            return (
                np.hstack([input_emb.take(lag, axis=0) for lag in lags])
                @ position_weights
            )

        lags = histories(symbols, self.settings.context)
        contexts = np.ravel_multi_index(lags, shape)
        uncached = distinct(contexts[np.isnan(normalizers[contexts])])
        predicted = predict(np.unravel_index(uncached, shape))
        for start in range(0, len(uncached), _CONTEXTS_PER_MATMUL):
            batch = slice(start, start + _CONTEXTS_PER_MATMUL)
            normalizers[uncached[batch]] = log_sum_exp(
                predicted[batch] @ output_emb.T + offsets
            )
        logits = np.einsum("td,td->t", predict(lags), output_emb.take(symbols, axis=0))
        return (logits + offsets[symbols] - normalizers[contexts]) / np.log(10)

    @cached_property
    def _normalizers(self) -> np.ndarray:
        return np.full(
            (len(self.noise),) * self.settings.context, np.nan, dtype=np.float32
        )


def score_texts(
    docs: DataFrame, held_out: Column | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Train on all rows where `held_out` is not true, then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Each output row has `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training),
    `train_tokens`, the model's log10 probability `score`, and a smoothed unigram baseline
    `base_score`. Training rows are not deduplicated. With no training data, all symbols are
    about equally likely.
    """
    if settings.symbols**settings.context > _MAX_CONTEXTS:
        raise ValueError(f"symbols ** context must be at most {_MAX_CONTEXTS}")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    train_docs = texts.filter("NOT held_out")
    with scratch_tables(docs.sparkSession) as store:
        lexicon, rare_counts = count_words(
            train_docs, settings.symbols, True, store, settings.resident_words
        )
        model = train(train_docs, lexicon, settings)

        def score_batch(batch: pa.Array) -> Columns:
            symbols, totals = lexicon.encode(Words(batch, lower=True))
            scores = lexicon.symbol_scores(symbols, model.log10_probabilities(symbols))
            return {**totals, "log_symbols": scores}

        scored = compute_text_features(
            texts, score_batch, f"{WORD_TOTALS_SCHEMA}, log_symbols double"
        )
        rows = materialize(with_rare_counts(scored, rare_counts, store))
    smoothed_total = lexicon.tokens + SMOOTHING * (lexicon.distinct_tokens + 1)
    return rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (col("log_counts") + col("log_symbols")).alias("score"),
    )


def train(docs: DataFrame, lexicon: Lexicon, settings: Settings) -> LogBilinear:
    """Train on every token of `docs`, the corpus that `lexicon` was built from."""
    model = LogBilinear.untrained(settings, lexicon.masses)
    epochs = min(
        math.ceil(settings.min_visits / max(lexicon.tokens, 1)), settings.max_epochs
    )
    shards_per_phase = min(epochs, settings.phases)
    passes = math.ceil(epochs / settings.phases)

    def encode(texts: pa.Array) -> Columns:
        symbols, _ = lexicon.encode(Words(texts, lower=True))
        ends = np.flatnonzero(symbols == END)[:-1] + 1
        return {"symbols": [text.tobytes() for text in np.split(symbols, ends)]}

    with scratch_tables(docs.sparkSession) as store:
        shard = pmod(xxhash64("doc_id", "text"), lit(settings.phases)).alias("share")
        encoded = store(
            compute_text_features(docs.select(shard, "text"), encode, "symbols binary")
        )
        for phase in range(settings.phases):
            phase_docs = encoded.filter(
                pmod(col("share") - phase, lit(settings.phases)) < shards_per_phase
            )
            model = _train_phase(
                model, phase_docs.select("symbols"), phase, passes, lexicon.tokens
            )
    return model


def _train_phase(
    model: LogBilinear, encoded: DataFrame, phase: int, passes: int, corpus_tokens: int
) -> LogBilinear:
    """Train a model replica per partition, then average the parameters weighted by token count."""
    settings = model.settings
    learning_rate = settings.learning_rate * (1 - phase / settings.phases)
    weight_decay = settings.prior_precision / max(corpus_tokens, 1)
    batch_tokens = settings.batch_groups * settings.group_tokens
    noise_shape = (settings.batch_groups, settings.noise_samples)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An unpickled array has its own dtype instance, which makes `np.add.at` much slower.
        replica = replace(model, parameters=model.parameters.astype(np.float32))
        rng = np.random.default_rng(
            [settings.seed, phase, TaskContext.get().partitionId()]
        )
        optimizer = Adam(replica.parameters)
        noise_cdf = np.cumsum(replica.noise)[:-1]
        num_tokens = 0
        texts = (
            np.frombuffer(text, np.int16) for b in batches for text in b[0].to_pylist()
        )
        for block in group_chunks(texts, _SHUFFLE_BUFFER_TOKENS):
            symbols = np.concatenate(block)
            examples = np.column_stack([symbols, *histories(symbols, settings.context)])
            num_tokens += len(symbols)
            for _ in range(passes):
                # Pad the last batch by wrapping around to the first.
                steps = math.ceil(len(symbols) / batch_tokens)
                for indices in np.resize(
                    rng.permutation(len(symbols)), (steps, batch_tokens)
                ):
                    noise = np.searchsorted(noise_cdf, rng.random(noise_shape))
                    minibatch = examples.take(indices, axis=0).astype(np.intp)
                    gradient = replica.gradient(
                        minibatch[:, 1:], minibatch[:, 0], noise
                    )
                    optimizer.step(
                        gradient + weight_decay * replica.parameters, learning_rate
                    )
        if num_tokens:
            parameter_ids = np.arange(len(replica.parameters))
            weights = np.full_like(parameter_ids, num_tokens)
            yield pa.record_batch(
                {
                    "number": parameter_ids,
                    "value": replica.parameters,
                    "tokens": weights,
                }
            )

    averaged = (
        encoded.mapInArrow(train_partition, "number bigint, value float, tokens bigint")
        .groupBy("number")
        .agg(expr("float(sum(double(value) * tokens) / sum(tokens)) AS value"))
        .toArrow()
        .sort_by("number")
    )
    return (
        replace(model, parameters=averaged["value"].to_numpy())
        if len(averaged)
        else model
    )


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to possibly repeated `rows` of `table`. NumPy is much faster on flat indices."""
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (rows[..., None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
