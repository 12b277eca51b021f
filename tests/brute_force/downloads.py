"""Reference download jobs. Manifests are parsed with `csv` and PDFs via their xref table."""

import csv
import hashlib
import io
import re
import zlib
from collections import Counter
from datetime import date
from functools import cache

from tests.brute_force.common import ASCII_DIGITS, group_by, rows
from tests.brute_force.layout import Obj, free_text, key_values
from tests.support import run_sql


def is_readable(content):
    return (
        bool(content)
        and content.startswith(b"%PDF-")
        and content.rstrip().endswith(b"%%EOF")
    )


@cache
def pdf_pages(content):
    offsets = re.findall(rb"(\d{10}) \d{5} [nf]", content[content.rindex(b"\nxref") :])

    def search_obj(obj_no, pattern):
        return re.compile(pattern, re.DOTALL).search(content, int(offsets[int(obj_no)]))

    root = re.search(rb"/Root (\d+)", content)[1]
    page_refs = search_obj(search_obj(root, rb"/Pages (\d+)")[1], rb"/Kids \[(.*?)\]")[
        1
    ]
    pages = []
    for page in page_refs.split()[::3]:
        height = float(search_obj(page, rb"/MediaBox \[0 0 \S+ (\S+)\]")[1])
        header = search_obj(
            search_obj(page, rb"/Contents (\d+)")[1], rb"/Length (\d+)(.*?)stream\n"
        )
        data = content[header.end() : header.end() + int(header[1])]
        stream = zlib.decompress(data) if b"Flate" in header[2] else data
        pages.append(
            [
                Obj(i, *obj)
                for i, obj in enumerate(parse_content_stream(stream.decode(), height))
            ]
        )
    return pages


def parse_content_stream(stream, height):
    for block, path in re.findall(
        r"(?s)BT(.*?)ET|((?:[-\d.\s]+ (?:m|l|c|re)\s)+)[Sf]", stream
    ):
        line_x = x = y = font_size = 0
        for new_size, dx, dy, hex_text in re.findall(
            r"(\S+) Tf|(\S+) (\S+) Td|<(\w*)> Tj", block
        ):
            font_size = float(new_size or font_size)
            if dx:
                x = line_x = line_x + float(dx)
                y += float(dy)
            for char in bytes.fromhex(hex_text).decode("utf-16-be"):
                yield "char", char, x, height - y - font_size, x + font_size / 2, height - y
                x += font_size / 2
        if path:
            coords = [float(token) for token in re.findall(r"[-\d.]+", path)]
            xs, ys = coords[::2], coords[1::2]
            kind = "rect" if "re" in path else "line" if len(xs) == 2 else "curve"
            if kind == "rect":
                xs, ys = (xs[0], sum(xs)), (ys[0], sum(ys))
            yield kind, None, min(xs), height - max(ys), max(xs), height - min(ys)


@cache
def document(content):
    if not is_readable(content):
        return None, None, "bad_pdf"
    first_page = pdf_pages(content)[0]
    return free_text(first_page), *key_values(first_page)


def downloads(data_dir):
    responses = [row for row in rows(data_dir, "pdf_responses") if row["status"] == 200]
    sorted_responses = sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    )
    return {row["url"]: row["content"] for row in sorted_responses if row["content"]}


def manifests(data_dir):
    for file in sorted(
        rows(data_dir, "manifest_files"), key=lambda file: file["file_id"]
    ):
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        yield file, header, records


def manifest_header_audit(data_dir):
    for file, header, records in manifests(data_dir):
        if "pdf_urls" not in header:
            yield file["file_id"], file["landed_at"], ",".join(
                filter(None, header)
            ), len(records)


def manifest_entries(data_dir):
    entries = []
    for file, header, records in manifests(data_dir):
        if "pdf_urls" in header:
            url_index = header.index("pdf_urls")
            for entry_no, record in enumerate(records, 1):
                url = "".join(record[url_index : url_index + 1]) or None
                entries.append((len(entries) + 1, file["file_id"], entry_no, url))
    return entries


def download_schedule(data_dir):
    queued_per_host = Counter()
    by_url = group_by(
        manifest_entries(data_dir), lambda entry: (entry[3] or "").strip(" ")
    )
    for url, entries in by_url.items():
        if host_match := re.match("https?://([^/?#]+)", url):
            host = host_match[1].lower()
            yield url, host, entries[0][0], len(entries), 2 * queued_per_host[host]
            queued_per_host[host] += 1


def pdf_download_archive(data_dir):
    content_by_url = downloads(data_dir)
    for sl_no, _, _, url in manifest_entries(data_dir):
        if content := content_by_url.get(url):
            digest = hashlib.sha256(content).hexdigest()
            yield sl_no, url, f"out/{sl_no}.pdf", len(content), digest, None
        else:
            yield sl_no, url, None, None, None, "fetch_failed" if url else "missing_url"


def pdf_manifest_extraction(data_dir):
    content_by_url = downloads(data_dir)
    for sl_no, url, path, _, _, failure in pdf_download_archive(data_dir):
        text, fields, error = (
            (None, None, failure) if failure else document(content_by_url[url])
        )
        for key, value in (fields or {None: None}).items():
            yield sl_no, url, path, text, key, value, error


def pdf_object_decoding(data_dir):
    for response in rows(data_dir, "pdf_responses"):
        if response["status"] == 200 and is_readable(response["content"]):
            for page_no, objects in enumerate(pdf_pages(response["content"])):
                for obj in objects:
                    yield response["response_id"], page_no, *obj


def later_page_audit(data_dir):
    for url, content in downloads(data_dir).items():
        if is_readable(content):
            first_page, *later_pages = pdf_pages(content)
            chars = [
                sum(obj.kind == "char" for obj in page)
                for page in (first_page, *later_pages)
            ]
            object_count = sum(map(len, later_pages))
            if later_pages:
                yield url, len(chars), chars[0], sum(chars[1:]), object_count - sum(
                    chars[1:]
                )


def stream_pdf_extraction(data_dir):
    for response in rows(data_dir, "pdf_responses"):
        if response["status"] == 200 and (content := response["content"]):
            text, fields, error = document(content)
            page_count = len(pdf_pages(content)) if is_readable(content) else None
            field_count = len(fields) if fields else None
            yield response["response_id"], response[
                "url"
            ], page_count, text, field_count, error


def number(text, bits=63):
    digits = re.search("[0-9]+", (text or "").translate(ASCII_DIGITS).replace(",", ""))
    return int(digits[0]) if digits and int(digits[0]) < 2**bits else None


def day(text):
    date_match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text or "")
    try:
        return date_match and date(*map(int, reversed(date_match.groups())))
    except ValueError:
        return None


def extract_field_table(data_dir):
    for url, content in downloads(data_dir).items():
        if is_readable(content):
            text, fields, _ = document(content)
            fields = fields or {}
            heading = re.search(r"(?m)^दस्त: (\d+)/(\d+)", text)
            deed_key = (
                (number(heading[1]), number(heading[2], 31))
                if heading
                else (None, None)
            )
            amounts = (
                number(fields.get(key))
                for key in ("मोबदला", "बाजारभाव", "मुद्रांक शुल्क")
            )
            deed_date = day(fields.get("दिनांक"))
            yield url, *deed_key, fields.get("दस्त प्रकार"), *amounts, deed_date, len(
                fields
            )


def listing_extract_reconciliation(data_dir):
    extracts = {row[0]: (row[4], row[7]) for row in extract_field_table(data_dir)}
    deeds = run_sql("deed_register", data_dir).to_pylist()
    for deed in deeds:
        url = deed["index2_url"]
        extract_price, extract_date = extracts.get(url, (None, None))
        value_pairs = (
            (deed["price"], extract_price),
            (deed["deed_date"], extract_date),
        )
        matches = [
            left == right for left, right in value_pairs if None not in (left, right)
        ]
        if url not in extracts:
            status = "no_extract"
        else:
            status = (
                "not_comparable"
                if not matches
                else "agrees" if all(matches) else "differs"
            )
        yield deed["row_index"], url, *value_pairs[0], *value_pairs[1], status
    for url in extracts.keys() - {deed["index2_url"] for deed in deeds}:
        yield None, url, None, extracts[url][0], None, extracts[url][1], "no_listing"
