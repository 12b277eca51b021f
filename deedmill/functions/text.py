"""Parse words, digits, amounts and dates from Devanagari and Latin text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    nullif,
    reflect,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
)

from deedmill.functions.arrays import let

# Vowel signs are Unicode marks, not letters, so `\w` would split a Devanagari word.
WORD = r"[\p{L}\p{M}]+"
DEVANAGARI = r"\p{InDevanagari}"
DEVANAGARI_DIGITS = "०१२३४५६७८९"

# Match a JSON number with over 15 digits or a three-digit exponent, skipping over complete strings
# and other tokens.
_LONG_NUMBER = (
    r"(?=-?[0-9.]{17}|[-0-9.]++[eE][-+]?[0-9]{3})"
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,\]}])"
)
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-+.\w]++|[^-+.\w"]++'
_UP_TO_LONG_NUMBER = rf"\G((?:(?!{_LONG_NUMBER})(?:{_JSON_TOKEN}))*+)({_LONG_NUMBER})"


def extract_words(text: Column | str) -> Column:
    """Tokenize text into maximal sequences of Unicode letters and marks, in order."""
    return regexp_extract_all(text, lit(WORD), 0)


def has_devanagari(text: Column | str) -> Column:
    return regexp_like(text, lit(DEVANAGARI))


def to_ascii_digits(text: Column | str) -> Column:
    return translate(text, DEVANAGARI_DIGITS, "0123456789")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.isNotNull(), normalized)


def char_ngrams(text: Column | str, size: int) -> Column:
    """Return all n-grams of `size` code points in order, or an empty array for shorter text."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1)


def format_template(template: str, *values: Column) -> Column:
    """Replace each `{}` in `template` with a value. The result is null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first match, or return null if there is no match.

    Spark returns an empty string for no match, and each one costs `try_cast` an internal exception.
    """
    return nullif(regexp_extract(text, pattern, group), lit(""))


def extract_first_number(text: Column) -> Column:
    """Parse the first sequence of ASCII digits, returning null if there is none or it overflows."""
    return regexp_extract_or_null(text, "[0-9]+").try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount such as `4500000` or `रु. 45,00,000/-`."""
    return extract_first_number(replace(text, lit(",")))


def parse_dmy_date(text: Column) -> Column:
    """Parse a day/month/year date such as `9/4/2022` or `09/04/2022`, returning null if invalid."""
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
    return regexp_replace(
        regexp_extract_or_null(text, pattern), pattern, "$3-$2-$1"
    ).try_cast("date")


def json_member(body: Column, field_name: str) -> Column:
    """Extract a top-level JSON field, returning strings unescaped and other values as JSON.

    The result is null unless `body` is exactly one valid object. Spark's parser ignores trailing
    content, so the body is wrapped in an array and followed by a sentinel holding its MD5 digest.
    The parser only reaches the sentinel if there is no trailing content.
    Numbers that a double cannot represent are parsed as strings prefixed with that digest, then
    restored.
    """
    digest = md5(body)
    escaped_body = regexp_replace(
        body, _UP_TO_LONG_NUMBER, format_template('$1"{}$2"', digest)
    )
    parsed = from_json(
        format_template('[{},{"_seal":"{}"}]', escaped_body, digest),
        f"array<struct<`{field_name}`: string, _seal: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    value = let(
        parsed,
        lambda items: when(get(items, 1)["_seal"] == digest, items[0][field_name]),
    )
    escaped_number_pattern = format_template('"?{}([-+.eE0-9]+)"?', digest)

    def restore_numbers(text: Column) -> Column:
        restored = regexp_replace(text, escaped_number_pattern, lit("$1"))
        return when(text.contains(digest), restored).otherwise(text)

    return let(value, restore_numbers)
