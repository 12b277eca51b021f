"""Translating columns into English through a replaceable service."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from json import JSONDecodeError
from typing import Protocol
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from deedmill.functions.batches import strings
from deedmill.listing import PARTY_NAMES, TEXT_CELLS
from deedmill.operators.joins import salted_join
from deedmill.workspace import materialize

# From texts and their language (or "auto") to as many English texts. A service refuses a text with
# a ValueError or one of these HTTP statuses; any other error means that it is out of order.
Service = Callable[[list[str], str], Sequence[str]]
REJECTION_STATUSES = (400, 413, 422)

ERROR_COLUMN = "translation_error"
BATCH_SIZE = 100

# The language that listings are declared in, and what an empty cell reads in an English table.
DEFAULT_SOURCE = "hi"
EMPTY_TEXT = "null"


class Translator(Protocol):
    def translate(self, df: DataFrame, columns: Sequence[str], src: str) -> DataFrame:
        """Replace `columns` with their English text and add `translation_error`.

        Null and empty values stay as they are. A value that fails becomes null.
        """

    def in_task(self) -> "ServiceTranslator | None":
        """The same translation in a form that one task can apply to its own rows, if any."""


@dataclass(frozen=True)
class ServiceTranslator:
    """Calls `service` from the tasks, with one column of at most `batch_size` rows at a time.

    `connections` limits how many tasks call at once. With `strict`, any failure ends the job;
    with `stop_on_outage`, only one that is not the refusal of a text.
    """

    service: Service
    batch_size: int = BATCH_SIZE
    connections: int | None = None
    strict: bool = False
    stop_on_outage: bool = False

    def translate(self, df: DataFrame, columns: Sequence[str], src: str) -> DataFrame:
        outputs = [*columns, ERROR_COLUMN]

        @arrow_udf(", ".join(f"`{name}` string" for name in outputs))
        def translated(*inputs: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self.translate_arrays(inputs, src), outputs
            )

        if self.connections:
            df = df.repartition(self.connections)
        # Marked nondeterministic so that the optimizer never repeats the calls.
        called = df.withColumn("_english", translated.asNondeterministic()(*columns))
        english = {name: col("_english")[name] for name in outputs}
        return called.withColumns(english).drop("_english")

    def in_task(self) -> "ServiceTranslator":
        return self

    def translate_arrays(self, columns: Sequence[pa.Array], src: str) -> list[pa.Array]:
        """The English of each column, and after them each row's first error."""
        results = [self._translate_values(strings(values), src) for values in columns]
        errors = [None] * len(columns[0])
        for _, failures in results:
            for row, failure in failures.items():
                errors[row] = errors[row] or failure
        fields = [*(english for english, _ in results), errors]
        return [pa.array(field, pa.string()) for field in fields]

    def _translate_values(
        self, values: list[str | None], src: str
    ) -> tuple[list[str | None], dict[int, str]]:
        english, failed_rows = [], {}
        for start in range(0, len(values), self.batch_size):
            batch = values[start : start + self.batch_size]
            replies, failures = self._call(
                list(dict.fromkeys(filter(None, batch))), src
            )
            english += [replies.get(value) if value else value for value in batch]
            if failures:
                failed_rows |= {
                    row: failures[value]
                    for row, value in enumerate(batch, start)
                    if value in failures
                }
        return english, failed_rows

    def _call(
        self, texts: list[str], src: str
    ) -> tuple[dict[str, str], dict[str, str]]:
        """Return replies and failures by text. A refused call is halved to isolate its cause."""
        if not texts:
            return {}, {}
        try:
            return dict(zip(texts, self.service(texts, src), strict=True)), {}
        except Exception as error:
            refused = _is_rejection(error)
            if self.strict or (self.stop_on_outage and not refused):
                raise
            if len(texts) == 1 or not refused:
                return {}, dict.fromkeys(texts, f"{type(error).__name__}: {error}")
        middle = len(texts) // 2
        first = self._call(texts[:middle], src)
        second = self._call(texts[middle:], src)
        return first[0] | second[0], first[1] | second[1]


@dataclass(frozen=True)
class DistinctTranslator:
    """Sends each distinct value of the whole table to `inner` once, for services that cost."""

    inner: Translator

    def in_task(self) -> ServiceTranslator | None:
        return self.inner.in_task()

    def translate(self, df: DataFrame, columns: Sequence[str], src: str) -> DataFrame:
        rows = materialize(df.withColumn("_row", monotonically_increasing_id()))
        texts = cell_values(rows, columns).select("source_text").distinct()
        found = look_up_cells(
            rows, "_row", columns, translate_texts(texts, self.inner, src)
        )
        english = found.select(
            "_row",
            *(col(name)["english"].alias(name) for name in columns),
            coalesce(*(col(name)[ERROR_COLUMN] for name in columns)).alias(
                ERROR_COLUMN
            ),
        )
        return (
            rows.drop(*columns).join(english, "_row").select(*df.columns, ERROR_COLUMN)
        )


def translate_records(
    records: DataFrame,
    translator: Translator,
    src: str = DEFAULT_SOURCE,
    empty: str = EMPTY_TEXT,
    party_names: Mapping[str, str] = PARTY_NAMES,
) -> DataFrame:
    """Translate the five text cells, write `empty` for empty ones and rename the two parties."""
    was_empty = {f"_empty_{name}": col(name) == "" for name in TEXT_CELLS}
    english = translator.translate(records.withColumns(was_empty), TEXT_CELLS, src)
    filled = {
        name: when(col(flag), empty).otherwise(col(name))
        for name, flag in zip(TEXT_CELLS, was_empty, strict=True)
    }
    return (
        english.withColumns(filled)
        .drop(*was_empty)
        .withColumnsRenamed(dict(party_names))
    )


def translate_texts(texts: DataFrame, translator: Translator, src: str) -> DataFrame:
    """Add `english` and `translation_error` to each `source_text`, and store the replies."""
    pairs = texts.withColumn("english", col("source_text"))
    return materialize(translator.translate(pairs, ["english"], src))


def cell_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `cell_name` and `source_text` of every cell that is neither null nor empty."""
    return df.unpivot([], list(columns), "cell_name", "source_text").filter(
        "source_text != ''"
    )


def look_up_cells(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    translations: DataFrame,
    empty: str = "",
) -> DataFrame:
    """Return `key` and, for each column, what `translations` holds for its value, as a struct.

    `translations` has `source_text`, `english` and any further columns. The `english` of an empty
    cell is `empty`.
    """
    english = when(col("source_text") == "", empty).otherwise(col("english"))
    entry = struct("cell_no", *translations.drop("source_text").columns)
    cells = df.select(key, posexplode(array(*columns)).alias("cell_no", "source_text"))
    return (
        salted_join(cells, translations, ["source_text"], "left", spread_by=key)
        .withColumn("english", english)
        .groupBy(key)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(key, *(col("entries")[n].alias(name) for n, name in enumerate(columns)))
    )


def _is_rejection(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in REJECTION_STATUSES
    return isinstance(error, ValueError) and not isinstance(
        error, OSError | JSONDecodeError
    )
