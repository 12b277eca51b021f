"""String-based URL helpers.

Spark's `parse_url` rejects the spaces and invalid characters found in scraped links.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from deedmill.functions.arrays import let

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"(?:{_SCHEME})?(?://[^/?#]*)?"
_ORIGIN_PATH_REST = rf"(?s)\A({_ORIGIN})([^?#]*)(.*)"


def is_http_url(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://")


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first `://` and the path, query or fragment."""
    return when(url.contains("://"), lower(regexp_extract(url, "://([^/?#]*)", 1)))


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve a link against the URL of its page, following RFC 3986 section 5.2."""

    def get_base_prefix(pattern: str) -> Column:
        return regexp_extract(base_url, rf"\A{pattern}", 0)

    prefix = (
        when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), get_base_prefix(_SCHEME))
        .when(link.startswith("/"), get_base_prefix(_ORIGIN))
        .when(link.startswith("?"), get_base_prefix("[^?#]*"))
        .when(link.rlike(r"\A(#|\z)"), get_base_prefix("[^#]*"))
        .when(
            base_url.rlike(rf"\A{_SCHEME}//[^/?#]*+(?!/)"),
            concat(get_base_prefix(_ORIGIN), lit("/")),
        )
        .otherwise(get_base_prefix("[^?#]*/"))
    )
    return let(concat(prefix, link), _remove_dot_segments)


def link_or_text(text: Column, href: Column, page_url: Column, label: str) -> Column:
    """Return a cell's resolved link (null if missing) if its text equals `label`, else its text."""
    link = btrim(href, lit(" \t\n\f\r"))
    return when(text == label, resolve_url(page_url, link)).otherwise(text)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    origin, path, suffix = (
        regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    normalized = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(url.contains("/."), normalized).otherwise(url)
