"""Synthetic edge-case rows that are appended to the sample tables for testing."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from deedmill.sources.inputs import SCHEMAS, input_path
from tests.support import (
    NOON,
    make_listing_row,
    build_pdf,
    draw_pdf_table,
    draw_pdf_text,
    make_result_page,
)

FIRST_EDGE_CASE_ID = 10_000
SHARED_LINK = "https://Odd.example:8080/pending.pdf"
LOCATION = {"district": "जिल्हा", "taluka": "तालुका", "village": "गाव"}


def write_sample_with_edge_cases(sample_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(input_path(sample_dir, name))
        edge_rows = list(
            EDGE_CASE_GENERATORS[name](table.to_pylist(), random.Random(name))
        )
        if name not in ("glossary", "page_objects"):
            id_column = table.column_names[0]
            edge_rows = [
                {**row, id_column: FIRST_EDGE_CASE_ID + 3 * n}
                for n, row in enumerate(edge_rows)
            ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_rows, table.schema)]
        )
        pq.write_table(combined, input_path(target_dir, name))


def make_rows_with_nulls(sample, rng, columns, count):
    """Return copies of random sample rows, each with one of `columns` set to null."""
    return [{**rng.choice(sample), rng.choice(columns): None} for _ in range(count)]


def deed_records(sample, rng):
    yield from make_rows_with_nulls(sample, rng, list(sample[0])[1:-1], 200)
    base = {
        **LOCATION,
        "search_year": "2020",
        "office": "कार्यालय 1",
        "reg_year": "2020",
    }
    base |= {"index2_url": SHARED_LINK, "scraped_at": NOON, "doc_type": "खरेदीखत"}
    # Skewed key: one deed scraped many times, with tied timestamps and conflicting values.
    for n in range(1500):
        scraped_at = NOON + timedelta(microseconds=n % 3)
        yield {
            **base,
            "doc_no": "1",
            "claimant": rng.choice([None, "", "अ"]),
            "scraped_at": scraped_at,
        }
    # One property with many deeds over a few dates, each referencing the previous deed.
    for n in range(2, 140):
        details = (
            f"मिळकत: 1; दिनांक: {rng.randint(1, 9)}/1/2020; मोबदला: {rng.randint(0, 5)}000;"
            f" क्षेत्र: 10 चौ.मी.; मूळ दस्त: {n - 1}/2020"
        )
        doc_type = rng.choice(["खरेदीखत", "गहाणखत", "गहाणमुक्ती", "बक्षीसपत्र"])
        parties = {
            "executant": f"party {n}",
            "claimant": rng.choice([f"party {n + 1}", " "]),
        }
        yield {
            **base,
            **parties,
            "doc_no": str(n),
            "doc_type": doc_type,
            "other_info": details,
        }
    parsing_edge_cases = [
        (
            f"मोबदला: {10**19}; दिनांक: 29/2/2021; क्षेत्र: 5",
            "१) श्री. राम\r\n\n 2)सौ. सीता ",
        ),
        (
            "मिळकत: 7; मिळकत:; दिनांक: 1/1/0000; मूळ दस्त: 1/2/3",
            "श्री.\nश्री. \nमे.कंपनी\n1) 2) X",
        ),
        (
            "नोंद मिळकत: 8;मोबदला :रु. ४,५०/- : 9;\nदिनांक: 1/1/2020",
            "E\N{COMBINING ACUTE ACCENT}",
        ),
        (
            "दिनांक: 1/1/2020\n; क्षेत्र: 1.5  चौ.फूट; 𝒜𝒷 😀",
            "𝒜𝒷\N{NO-BREAK SPACE}\tc\n𝒜𝒷 d",
        ),
    ]
    for n, (details, names) in enumerate(parsing_edge_cases, 500):
        yield {**base, "doc_no": f"00{n}", "other_info": details, "executant": names}
    heirs = "\n".join(f"heir {n * 7919}" for n in range(70))
    yield {**base, "doc_no": "600", "executant": heirs, "claimant": heirs}
    for doc_no in ("9" * 18, "9" * 19, "12\n", "-3"):
        yield {**base, "doc_no": doc_no}


def result_pages(sample, rng):
    yield from make_rows_with_nulls(sample, rng, list(sample[0])[2:-1], 10)
    # One search captured many times with the same timestamp.
    for _ in range(60):
        listing_rows = [
            make_listing_row(rng.choice(["", "1", "2"]), rng.choice("ab"))
            for _ in range(3)
        ]
        yield make_result_page(0, *listing_rows, search_year="2023", **LOCATION)
    yield make_result_page(
        0,
        '<tr id="tbdata"></tr>',
        make_listing_row("3", "&amp;lt; <BR/><br> x", "?a=1"),
    )
    yield make_result_page(0, html="")
    yield make_result_page(
        0, html=f"<div id=total>{'9' * 20}</div><table><thead><th>a.b<th>ab"
    )


def search_requests(sample, rng):
    yield from make_rows_with_nulls(sample, rng, list(sample[0])[1:], 15)
    for text in (None, "", "", "b", "_", "𝒜𝒷"):
        yield {
            **LOCATION,
            "search_year": rng.choice(["2020", "2023"]),
            "free_text": text,
        }
    yield {**sample[0], "search_year": "2020\n"}


def manifest_files(sample, rng):
    csv_texts = [
        None,
        "",
        "\n\r\npdf_urls",
        'a,"pdf_urls"\r\n""\r\n,\n,""""\n"x\r\n\r\ny"," https://b.example/a,b "\n \n,http://',
        "pdf_urls\n" + f"{SHARED_LINK}\n" * 150,
        "pdf_urls\n" + "\n".join(f"https://odd.example/{n}" for n in range(5)),
    ]
    return [{"landed_at": NOON, "csv_text": text} for text in csv_texts]


def pdf_responses(sample, rng):
    yield from make_rows_with_nulls(sample, rng, list(sample[0])[3:], 30)
    table = draw_pdf_table(
        ["मोबदला", "1"], ["", "x"], ["मोबदला", "२,०००"], ["दिनांक", "3/1/2020"]
    )
    extract_pdf = build_pdf(
        draw_pdf_text("दस्त: ७/2020", 50, 750) + table, "", compress=True
    )
    contents = [
        build_pdf(""),
        build_pdf(draw_pdf_table("a", "b")),
        extract_pdf + b" " * 99,
        extract_pdf[:-3],
        b"",
    ]
    for n, content in enumerate(contents):
        url = f"https://odd.example/{n}"
        yield {"url": url, "fetched_at": NOON, "status": 200, "content": content}
    yield {
        "url": SHARED_LINK,
        "fetched_at": NOON,
        "status": 200,
        "content": extract_pdf,
    }
    yield {"url": "no address", "fetched_at": NOON}
    # Boundary case: failures exactly five minutes apart, with some gaps one microsecond longer.
    for n in rng.sample(range(100), 100):
        fetched_at = NOON + timedelta(minutes=5 * n, microseconds=n // 30)
        yield {
            "url": SHARED_LINK,
            "fetched_at": fetched_at,
            "status": 503,
            "elapsed_ms": n % 7,
        }


def page_objects(sample, rng):
    yield from sample[:400] * 20
    # Random page objects, on a coordinate grid fine enough to hit every tolerance exactly.
    for page in range(120):
        page_key = {
            "doc_id": FIRST_EDGE_CASE_ID + page // 3,
            "page_no": page % 3 + page // 100,
        }
        for obj_id in range(rng.choice([1, 70, 70, 70])):
            kind = rng.choice(["char"] * 9 + ["line", "line", "rect", "curve"])
            x0, top = (
                rng.randrange(6) * 16.0 + rng.choice([0, 0, 0, 1, 3, 4]) for _ in "xy"
            )
            width, height = (rng.choice([2, 13, 16, 16, 32, 64]) for _ in "xy")
            text = None
            if kind == "char":
                x0 = x0 - 2
                top = top - 2
                width = rng.choice([4, 12, 13])
                height = 4
                text = rng.choice([*"abcdeक्", " ", "", "\N{NO-BREAK SPACE}", None])
            elif kind == "line":
                width, height = rng.choice([(width, 0), (0, height)])
            bbox = {"x0": x0, "top": top, "x1": x0 + width, "bottom": top + height}
            yield {**page_key, "obj_id": obj_id, "kind": kind, "text": text, **bbox}


def translation_log(sample, rng):
    yield from make_rows_with_nulls(sample, rng, list(sample[0])[3:], 60)
    successful_call = {"called_at": NOON, "status": 200, "detected_lang": "mr"}
    for _ in range(500):
        yield {
            **successful_call,
            "source_text": "खरेदीखत",
            "english": rng.choice(["Sale", "sale", ""]),
        }
    yield {**successful_call, "source_text": "", "english": "nothing"}


def quote_responses(sample, rng):
    bodies = [
        '{"content": "a", "content": " b\\n"}',
        '{"content": {"a": [1, true], "b": "é"}}',
        '{"content": "a"} trailing',
        '{"content": "a"}]',
        '{"content": "a"},{"content": "b"}',
        "{'content': 'a'}",
        "null",
    ]
    return [{"fetched_at": NOON, "body": body} for body in bodies]


def glossary(sample, rng):
    entries = [
        ("hi", "en", "; ", "never"),
        ("mr", "de", "गाव", "Dorf"),
        ("mr", "en", "𝒜𝒷", ""),
    ]
    return [dict(zip(sample[0], entry, strict=True)) for entry in entries]


def party_reviews(sample, rng):
    names = ["", " ", "श्री.", "a\nb", "."]
    return [{"name_a": rng.choice(names), "name_b": name} for name in names]


def portal_villages(sample, rng):
    return [LOCATION, LOCATION]


EDGE_CASE_GENERATORS = {
    "portal_villages": portal_villages,
    "search_requests": search_requests,
    "glossary": glossary,
    "result_pages": result_pages,
    "deed_records": deed_records,
    "manifest_files": manifest_files,
    "pdf_responses": pdf_responses,
    "page_objects": page_objects,
    "translation_log": translation_log,
    "quote_responses": quote_responses,
    "party_reviews": party_reviews,
}
