"""Glossary-based translation: an offline, deterministic substitute for the remote service."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache, partial
from itertools import repeat
from typing import Any

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from deedmill.functions.batches import strings
from deedmill.functions.text import WORD, extract_words
from deedmill.operators.joins import is_broadcastable, salted_join
from deedmill.operators.translation import ERROR_COLUMN, ServiceTranslator
from deedmill.workspace import materialize

# Candidate languages for "auto" detection. Ties resolve to the first.
LANGUAGES = ("mr", "hi")

_CACHED_TOKENS = 100_000
_WORD = regex.compile(f"({WORD})")
_PHRASE_RESULT_TYPE = pa.struct({"english": pa.string(), "phrase_count": pa.int32()})
_DETECTION_RESULT_TYPE = pa.struct(
    {"src_lang": pa.string(), "known_words": pa.int32(), "english": pa.string()}
)


class Glossary:
    """Translator backed by the English entries of a `glossary` table.

    A glossary within the broadcast limit is broadcast, so texts are translated without a shuffle.
    A larger one is first joined on words to attach the candidate entries to each row.
    """

    def __init__(self, table: DataFrame):
        self.entries = table.where("dst_lang = 'en'").select(
            "src_lang", "term", "translation"
        )

    def terms(self, src: str) -> DataFrame:
        """Return `term` and `translation` for one source language."""
        return self.entries.where(col("src_lang") == src).drop("src_lang")

    def translate(self, df: DataFrame, columns: Sequence[str], src: str) -> DataFrame:
        """Translate each word found in the glossary. With `auto`, detect the language per value."""
        if translator := self.in_task():
            return translator.translate(df, columns, src)
        translated = self._rewrite(
            df, columns, partial(_Lexicon.by_word, src=src), pa.string()
        )
        return translated.withColumn(ERROR_COLUMN, lit(None).cast("string"))

    def in_task(self) -> ServiceTranslator | None:
        if self._shared is None:
            return None
        return ServiceTranslator(_GlossaryService(self._shared), strict=True)

    def translate_phrases(
        self, df: DataFrame, columns: Sequence[str], src: str
    ) -> DataFrame:
        """Replace each column with a struct of `english` and `phrase_count`, by longest match."""
        return self._rewrite(
            df, columns, partial(_Lexicon.by_phrase, src=src), _PHRASE_RESULT_TYPE
        )

    def detect_and_translate(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each column with a struct of `src_lang`, `known_words` and `english`."""

        def rewrite(lexicon: _Lexicon, text: str) -> tuple:
            language, known_words = lexicon.detect(text)
            return language, known_words, lexicon.by_word(text, language)

        return self._rewrite(df, columns, rewrite, _DETECTION_RESULT_TYPE)

    @cached_property
    def _shared(self) -> Broadcast | None:
        if not is_broadcastable(self.entries):
            return None
        entries = self.entries.toArrow().to_pylist()
        return self.entries.sparkSession.sparkContext.broadcast(_index_entries(entries))

    def _rewrite(
        self,
        df: DataFrame,
        columns: Sequence[str],
        rewrite: Callable[["_Lexicon", str], Any],
        result_type: pa.DataType,
    ) -> DataFrame:
        """Apply `rewrite` to each non-null value in `columns`."""
        broadcast_index = self._shared

        @arrow_udf(from_arrow_type(result_type))
        def rewrite_udf(texts: pa.Array, *row_entries: pa.Array) -> pa.Array:
            if broadcast_index is None:
                lexicons = (
                    _Lexicon(*_index_entries(row or ()))
                    for row in row_entries[0].to_pylist()
                )
            else:
                lexicons = [_Lexicon(*broadcast_index.value)] * len(texts)
            pairs = zip(lexicons, strings(texts), strict=True)
            results = [
                None if text is None else rewrite(lexicon, text)
                for lexicon, text in pairs
            ]
            return pa.array(results, result_type)

        if broadcast_index is not None:
            return df.withColumns({name: rewrite_udf(name) for name in columns})
        enriched = self._with_own_entries(df, columns)
        results = enriched.withColumns(
            {name: rewrite_udf(name, "_entries") for name in columns}
        )
        return results.select(df.columns)

    def _with_own_entries(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        rows = materialize(df.withColumn("_row", monotonically_increasing_id()))
        row_words = array_distinct(extract_words(concat_ws(" ", *columns)))
        entries_by_first_word = self.entries.select(
            regexp_extract("term", rf"\A{WORD}", 0).alias("word"),
            struct("*").alias("entry"),
        )
        candidates = salted_join(
            rows.select("_row", explode(row_words).alias("word")),
            entries_by_first_word,
            ["word"],
            "inner",
            spread_by="_row",
        )
        row_entries = candidates.groupBy("_row").agg(
            collect_list("entry").alias("_entries")
        )
        return rows.join(row_entries, "_row", "left")


class PhraseGlossary(Glossary):
    """Glossary translator that prefers whole-phrase matches, such as entire column headers."""

    def in_task(self) -> None:
        return None

    def translate(self, df: DataFrame, columns: Sequence[str], src: str) -> DataFrame:
        english_cols = {name: col(name)["english"] for name in columns}
        return (
            self.translate_phrases(df, columns, src)
            .withColumns(english_cols)
            .withColumn(ERROR_COLUMN, lit(None).cast("string"))
        )


def _index_entries(entries: Iterable[dict]) -> tuple[dict, dict]:
    """Build per-language indexes: single words by term, phrases by first word (longest first)."""
    word_index = defaultdict(dict)
    phrase_index = defaultdict(dict)
    for entry in sorted(entries, key=lambda entry: -len(entry["term"])):
        language = entry["src_lang"]
        term = entry["term"]
        translation = entry["translation"]
        if _WORD.fullmatch(term):
            word_index[language][term] = translation
        elif first_word := _WORD.match(term):
            phrase_index[language].setdefault(first_word[0], []).append(
                (term, translation)
            )
    return word_index, phrase_index


class _GlossaryService:
    """Adapter that exposes the broadcast glossary as a translation service."""

    def __init__(self, broadcast_index: Broadcast):
        self.shared = broadcast_index
        self.lexicon: _Lexicon | None = None

    def __call__(self, texts: list[str], src: str) -> list[str]:
        self.lexicon = self.lexicon or _Lexicon(*self.shared.value)
        return [self.lexicon.by_word(text, src) for text in texts]


class _Lexicon:
    """Translates individual texts using the word and phrase indexes."""

    def __init__(self, word_index: dict, phrase_index: dict):
        def replace_words(token: str, language: str | None) -> str:
            parts = _WORD.split(token)
            return "".join(map(word_index[language].get, parts, parts))

        self.single = word_index
        self.longer = phrase_index
        # Cache by space-delimited token: most repeat, and word splitting is the bottleneck.
        self.replace_words = lru_cache(_CACHED_TOKENS)(replace_words)

    def detect(self, text: str) -> tuple[str | None, int]:
        words = _WORD.findall(text)
        hit_counts = {
            lang: sum(map(self.single[lang].__contains__, words)) for lang in LANGUAGES
        }
        best_lang = max(LANGUAGES, key=hit_counts.get)
        return (best_lang if hit_counts[best_lang] else None), hit_counts[best_lang]

    def language(self, text: str, src: str | None) -> str | None:
        return (self.detect(text)[0] or LANGUAGES[0]) if src == "auto" else src

    def by_word(self, text: str, src: str | None) -> str:
        return " ".join(
            map(self.replace_words, text.split(" "), repeat(self.language(text, src)))
        )

    def by_phrase(self, text: str, src: str) -> tuple[str, int]:
        language = self.language(text, src)
        word_index = self.single[language]
        phrase_index = self.longer[language]
        parts, cursor, phrase_count = [], 0, 0
        for word in _WORD.finditer(text):
            start = word.start()
            if start < cursor:
                continue
            term = word[0]
            translation = word_index.get(word[0], word[0])
            for phrase, phrase_translation in phrase_index.get(term, ()):
                if text.startswith(phrase, start) and not _WORD.match(
                    text, start + len(phrase)
                ):
                    term, translation = phrase, phrase_translation
                    break
            parts += [text[cursor:start], translation]
            cursor = start + len(term)
            phrase_count += " " in term
        return "".join([*parts, text[cursor:]]), phrase_count
