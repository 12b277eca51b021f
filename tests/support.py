"""Test helpers for building small inputs and comparing results."""

import io
import json
import math
import zlib
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedmill.plans.statements import load_statement
from deedmill.sources.inputs import SCHEMAS, input_path

NOON = datetime(2024, 2, 1, 12)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_tuples(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def measure_shuffle_bytes(df):
    """Execute `df` and return the total shuffle bytes written. Requires AQE to be disabled."""

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


class CallLog:
    """Records requests made by Spark tasks in a file that the driver can read."""

    def __init__(self, path):
        self.path = path

    def add(self, request):
        with self.path.open("a") as file:
            file.write(json.dumps(request) + "\n")

    def read(self):
        return [json.loads(line) for line in self.path.read_text().splitlines()]


def make_uppercase_translation_service(call_log):
    """Return a fake translation service that uppercases texts and raises on the text "refused"."""

    def translate(texts, src):
        call_log.add(texts)
        if "refused" in texts:
            raise ValueError("refused")
        return [text.upper() for text in texts]

    return translate


def make_echo_client(call_log):
    """Return a fake download client that echoes the URL, or raises if it contains "refused"."""

    def fetch(url):
        call_log.add(url)
        if "refused" in url:
            raise OSError("refused")
        return url.encode()

    return fetch


@cache
def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(load_statement(name)))


def make_listing_row(doc_no, details="", link="/index2/1.pdf"):
    cells = ["1", doc_no, "खरेदीखत", "कार्यालय 1", "2023", "मालक", "ग्राहक", details]
    cells.append(f'<a href="{link}">सूची क्र. २</a>')
    return '<tr id="tbdata">' + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def make_result_page(page_id, *rows, **overrides):
    html = f"<html><body><table>{''.join(rows)}</table></body></html>"
    url = "https://portal.example/search/results"
    return {
        "page_id": page_id,
        "url": url,
        "html": html,
        "captured_at": NOON,
        **overrides,
    }


def draw_pdf_text(text, x, y, font_size=10):
    return (
        f"BT /F1 {font_size} Tf {x} {y} Td <{text.encode('utf-16-be').hex()}> Tj ET\n"
    )


def draw_pdf_table(*rows):
    """Return PDF operators that draw a table of 200x20-point cells, downwards from y=700."""
    return "".join(
        f"{50 + 200 * col_no} {680 - 20 * row_no} 200 20 re S\n"
        + draw_pdf_text(text, 55 + 200 * col_no, 685 - 20 * row_no)
        for row_no, row in enumerate(rows)
        for col_no, text in enumerate(row)
    )


def build_pdf(*content_streams, compress=False):
    """Build a PDF with one 600x800-point page per content stream, stored in reverse order."""
    page_refs = " ".join(
        f"{3 + 2 * n} 0 R" for n in reversed(range(len(content_streams)))
    )
    bodies = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] >>".encode(),
    ]
    for stream in reversed(content_streams):
        data = zlib.compress(stream.encode()) if compress else stream.encode()
        stream_filter = b"/Filter /FlateDecode " if compress else b""
        bodies += [
            b"<< /Type /Page /MediaBox [0 0 600 800] /Contents %d 0 R >>"
            % (len(bodies) + 2),
            b"<< /Length %d %s>>\nstream\n%s\nendstream"
            % (len(data), stream_filter, data),
        ]
    content = b"%PDF-1.4\n"
    xref_table = b"0000000000 65535 f \n"
    for obj_no, body in enumerate(bodies, 1):
        xref_table += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (obj_no, body)
    trailer = b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n" % len(content)
    return (
        content
        + b"xref\n0 %d\n" % (len(bodies) + 1)
        + xref_table
        + trailer
        + b"%%EOF\n"
    )
