"""Tests for translation service calls and the jobs that persist their results."""

from urllib.error import HTTPError

import pytest

from deedmill.listing import CELLS, SOURCE_HEADERS
from deedmill.operators.glossary import Glossary
from deedmill.operators.joins import BROADCAST_LIMIT_SETTING
from deedmill.operators.translation import (
    DistinctTranslator,
    ServiceTranslator,
    translate_records,
)
from deedmill.plans.translation.memory import (
    update_translation_memory,
    translate_with_memory,
)
from deedmill.plans.translation.slices import translate_in_slices
from deedmill.plans.translation.tables import (
    correct_translations,
    table_with_translated_headers,
)
from deedmill.sources.translation_service import HttpTranslationService
from deedmill.sources.upserts import UpsertTable
from tests.brute_force.texts import terms
from tests.support import (
    NOON,
    CallLog,
    assert_same_rows,
    create_df,
    run_sql,
    make_uppercase_translation_service,
    to_tuples,
)

GLOSSARY_ENTRIES = [
    ("mr", "en", "घर", "house"),
    ("mr", "en", "घर क्र.", "House No."),
    ("hi", "en", "घर", "home"),
    ("hi", "en", "छत", "roof"),
    ("mr", "en", "लिहून देणार", "Will write"),
    ("mr", "en", "अनु क्र.", "Sr. No."),
]


def create_records_df(spark, *details):
    rows = [{"row_index": 10 * i, "other_info": text} for i, text in enumerate(details)]
    return create_df(spark, "deed_records", rows).select("row_index", *CELLS)


def collect_details(translated_df):
    return [
        text
        for _, text in sorted(
            to_tuples(translated_df.select("row_index", "other_info"))
        )
    ]


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls.jsonl")


@pytest.fixture
def glossary(spark):
    return Glossary(create_df(spark, "glossary", GLOSSARY_ENTRIES))


def test_service_translator_limits_batch_size_and_skips_null_or_empty_values(
    spark, calls
):
    texts = [None, "", " ", *(f"text {i}" for i in range(250))]
    translator = ServiceTranslator(make_uppercase_translation_service(calls))
    translated_df = translate_records(
        create_records_df(spark, *texts).coalesce(1), translator
    )
    assert collect_details(translated_df) == [
        None,
        "null",
        *(text.upper() for text in texts[2:]),
    ]
    assert sorted(map(len, calls.read())) == [53, 98, 100]


def test_translation_error_affects_only_failed_cell_unless_strict(spark, calls):
    records_df = create_records_df(spark, "a", "refused", "b").coalesce(1)
    translated_df = translate_records(
        records_df, ServiceTranslator(make_uppercase_translation_service(calls))
    )
    assert_same_rows(
        translated_df.select("other_info", "translation_error"),
        [("A", None), (None, "ValueError: refused"), ("B", None)],
    )
    with pytest.raises(Exception, match="refused"):
        translate_records(
            records_df,
            ServiceTranslator(make_uppercase_translation_service(calls), strict=True),
        ).collect()


def test_distinct_translator_sends_each_value_once(spark, calls):
    translator = DistinctTranslator(
        ServiceTranslator(make_uppercase_translation_service(calls), connections=2)
    )
    translated_df = translate_records(
        create_records_df(spark, *["a", "b", "", None] * 50), translator
    )
    assert collect_details(translated_df) == ["A", "B", "null", None] * 50
    assert sorted(text for batch in calls.read() for text in batch) == ["a", "b"]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_glossary_join_and_broadcast_results_match(
    spark, setting, glossary, broadcast_limit
):
    records_df = create_records_df(spark, "घर क्र. 5, घरे छत", "", None, "7")
    with setting(BROADCAST_LIMIT_SETTING, broadcast_limit):
        by_word_df = glossary.translate(records_df, ["other_info"], "auto")
        by_phrase_df = glossary.translate_phrases(records_df, ["other_info"], "mr")
    assert collect_details(by_word_df) == ["home क्र. 5, घरे roof", "", None, "7"]
    assert collect_details(by_phrase_df)[0] == {
        "english": "House No. 5, घरे छत",
        "phrase_count": 1,
    }


def test_header_translation_renames_columns_and_preserves_values(spark, data_dir):
    translated_df = table_with_translated_headers(spark, data_dir)
    glossary_terms = terms(data_dir, "mr")
    column_names = [
        glossary_terms[header].replace(".", "") for header in SOURCE_HEADERS.values()
    ]
    assert translated_df.columns == [
        "row_index",
        *column_names[:5],
        "buyer_name",
        "seller_name",
        *column_names[7:],
    ]
    assert_same_rows(translated_df, run_sql("stored_table_translation", data_dir))


def test_slices_resume_after_failure_without_duplicates(spark, calls, tmp_path):
    def run_translation(records_df, **options):
        translator = ServiceTranslator(
            make_uppercase_translation_service(calls), connections=1, strict=True
        )
        path = f"{tmp_path}/english"
        return translate_in_slices(
            records_df, path, translator, slice_size=2, **options
        )

    with pytest.raises(Exception, match="refused"):
        run_translation(create_records_df(spark, "a", "", "refused", "d", "e"))
    corrected_df = create_records_df(spark, "a", "", "c", "d", "e")
    assert collect_details(run_translation(corrected_df)) == ["A", "", "C", "D", "E"]
    assert [batch for batch in calls.read() if "a" in batch] == [["a"]]
    rerun_df = run_translation(
        create_records_df(spark, "v", "w", "x", "y", "z"), first_slice=2
    )
    assert collect_details(rerun_df) == ["A", "", "C", "D", "Z"]
    extended_df = run_translation(
        create_records_df(spark, "v", "w", "x", "y", "z", "new")
    )
    assert collect_details(extended_df) == ["A", "", "C", "D", "Z", "NEW"]


def test_resume_resends_only_incomplete_slice_by_default(spark, calls, tmp_path):
    texts = [f"text {i}" for i in range(1000)]
    translator = ServiceTranslator(
        make_uppercase_translation_service(calls), connections=1, strict=True
    )
    with pytest.raises(Exception, match="refused"):
        translate_in_slices(
            create_records_df(spark, *texts[:-1], "refused"), str(tmp_path), translator
        )
    assert len(calls.read()) == 10
    translated_df = translate_in_slices(
        create_records_df(spark, *texts), str(tmp_path), translator
    )
    assert collect_details(translated_df) == [text.upper() for text in texts]
    assert calls.read()[10:] == [texts[900:]]


def test_batches_are_sent_once_during_outage_and_retried_on_next_run(
    spark, calls, tmp_path
):
    def unavailable_service(texts, src):
        calls.add(texts)
        raise ConnectionRefusedError("down")

    records_df = create_records_df(spark, *(f"text {i}" for i in range(150)), None)
    failed_df = translate_in_slices(
        records_df, str(tmp_path), ServiceTranslator(unavailable_service)
    )
    assert (
        failed_df.filter("translation_error = 'ConnectionRefusedError: down'").count()
        == 150
    )
    assert len(calls.read()) == 2
    indexed_df = records_df.withColumnRenamed("row_index", "index")
    recovered_df = translate_in_slices(
        indexed_df,
        str(tmp_path),
        ServiceTranslator(make_uppercase_translation_service(calls)),
    )
    assert collect_details(recovered_df) == [*(f"TEXT {i}" for i in range(150)), None]
    with pytest.raises(Exception, match="down"):
        translate_records(
            records_df, ServiceTranslator(unavailable_service, stop_on_outage=True)
        ).collect()


@pytest.mark.parametrize("details", [[], ["घर", ""]])
@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_slices_support_joined_and_broadcast_glossaries(
    spark, setting, glossary, tmp_path, broadcast_limit, details
):
    with setting(BROADCAST_LIMIT_SETTING, broadcast_limit):
        translated_df = translate_in_slices(
            create_records_df(spark, *details), str(tmp_path), glossary
        )
    assert collect_details(translated_df) == [text and "home" for text in details]


def test_translation_memory_avoids_service_calls_on_rerun(spark, calls, tmp_path):
    memory_table = UpsertTable(f"{tmp_path}/memory", ["source_text"])
    update_translation_memory(
        create_df(spark, "translation_log", [(1, NOON, "a", 200, "mr", "known")]),
        memory_table,
    )
    records_df = create_records_df(spark, "a", "b", "b", "")
    translator = ServiceTranslator(make_uppercase_translation_service(calls))
    for expected_b_hits in (0, 1):
        assert_same_rows(
            translate_with_memory(records_df, memory_table, translator).select(
                "other_info", "memory_hits"
            ),
            [("known", 1), ("B", expected_b_hits), ("B", expected_b_hits), ("null", 0)],
        )
    assert calls.read() == [["b"]]


def test_corrected_table_matches_full_retranslation(spark, glossary, tmp_path):
    records_df = create_records_df(spark, "घर", "x", "", None, "छत")
    translated_table = UpsertTable(f"{tmp_path}/english", ["row_index"])
    translated_table.replace(translate_records(records_df, glossary, "hi"))
    changes_df = correct_translations(
        records_df, translated_table, glossary, "mr", f"{tmp_path}/changes"
    )
    assert changes_df.count() == 2
    assert_same_rows(
        translated_table.read(spark), translate_records(records_df, glossary, "mr")
    )


def test_http_service_retries_on_rate_limit_and_reassembles_chunked_texts():
    payloads = []

    def fake_post(url, payload):
        payloads.append(payload)
        if len(payloads) == 1:
            raise HTTPError(url, 429, "busy", None, None)
        return {"translatedText": [text.upper() for text in payload["q"]]}

    service = HttpTranslationService(
        "https://mt.example", max_chars=5, retry_waits=(0,), post=fake_post
    )
    assert service(["ab cd efg\nh", " ", "abcdefg"], "mr") == [
        "AB CD EFG\nH",
        " ",
        "ABCDEFG",
    ]
    assert payloads[1]["q"] == ["ab cd", "efg\nh", " ", "abcde", "fg"]


def test_http_service_does_not_retry_bad_request():
    attempts = []

    def fake_post(url, payload):
        attempts.append(payload)
        raise HTTPError(url, 400, "bad request", None, None)

    with pytest.raises(HTTPError):
        HttpTranslationService("https://mt.example", post=fake_post)(["a"], "auto")
    assert len(attempts) == 1
