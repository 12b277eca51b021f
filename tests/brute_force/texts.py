"""Reference implementations of glossary-based translation and the daily quote messages."""

import json
import unicodedata
from itertools import groupby

from tests.brute_force.common import rows


def is_letter(char):
    return unicodedata.category(char)[0] in "LM"


def terms(data_dir, src):
    entries = rows(data_dir, "glossary")
    return {
        entry["term"]: entry["translation"]
        for entry in entries
        if (entry["src_lang"], entry["dst_lang"]) == (src, "en")
    }


def by_word(text, known):
    tokens = ((is_word, "".join(chars)) for is_word, chars in groupby(text, is_letter))
    return "".join(
        known.get(token, token) if is_word else token for is_word, token in tokens
    )


def by_phrase(text, known, max_term_len):
    if text is None:
        return None, 0
    translated, phrase_count, pos = "", 0, 0
    while pos < len(text):
        starts_word = is_letter(text[pos]) and (
            pos == 0 or not is_letter(text[pos - 1])
        )
        candidate_ends = (
            range(min(len(text), pos + max_term_len), pos, -1) if starts_word else ()
        )
        for end in candidate_ends:
            if text[pos:end] in known and (
                end == len(text) or not is_letter(text[end])
            ):
                translated += known[text[pos:end]]
                phrase_count += " " in text[pos:end]
                pos = end
                break
        else:
            translated += text[pos]
            pos += 1
    return translated, phrase_count


def phrase_translation(data_dir):
    glossary = terms(data_dir, "mr")
    max_term_len = max(map(len, glossary), default=0)
    for record in rows(data_dir, "deed_records"):
        office, office_phrase_count = by_phrase(
            record["office"], glossary, max_term_len
        )
        details, details_phrase_count = by_phrase(
            record["other_info"], glossary, max_term_len
        )
        yield record[
            "row_index"
        ], office, details, office_phrase_count + details_phrase_count


def daily_quote_messages(data_dir):
    for response in rows(data_dir, "quote_responses"):
        try:
            content = json.loads(response["body"])["content"]
        except (TypeError, ValueError, KeyError):
            content = None
        if content is not None and not isinstance(content, str):
            content = json.dumps(content, separators=(",", ":"), ensure_ascii=False)
        fetch_date = response["fetched_at"].date()
        quote = None if content is None else f'Quote of the day: "{content}"'
        yield response["reply_id"], fetch_date, f"Today is {fetch_date}", content, quote
