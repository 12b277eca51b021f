"""A small synthetic test corpus that covers edge cases."""

import random
import re
import string

# Extra columns whose names deliberately collide with those the operators use internally.
COLLIDING_COLUMNS = (
    "key",
    "tag",
    "row",
    "spans",
    "set",
    "size",
    "stays",
    "score",
    "label",
    "length",
)
SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(
    f"`{name}` string" for name in (*COLLIDING_COLUMNS, "a.b")
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]


def generate_words(seed, length):
    """Sample words from a skewed distribution, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.3)) % 50_000}" for _ in range(length)]


def apply_random_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def edge_case_documents():
    """Return (doc_id, text) pairs covering duplicates, shared passages and other edge cases."""
    base_words = generate_words("crowd", 120)
    passage = generate_words("passage", 70)
    chain = generate_words("chain", 400)
    word_lists = [generate_words(n, 20 + 7 * n) for n in range(30)]
    word_lists += [base_words] * 60 + [
        apply_random_edits(base_words, n, 1 + n % 6) for n in range(250)
    ]
    word_lists += [
        generate_words(f"before{n}", 3 * n) + passage + generate_words(f"after{n}", 90)
        for n in range(12)
    ]
    word_lists += [chain[20 * n : 20 * n + 200] for n in (5, 1, 9, 3, 7, 0, 2, 4, 6, 8)]
    word_lists += [
        passage[:49],
        passage[:50],
        passage * 3,
        ["la"] * 300,
        ["la"] * 60,
        ["la"] * 4,
    ]
    word_lists += [
        generate_words("long", 60_000) + passage,
        ["x" * 300_000, "y"],
        ["x" * 299_999 + "z", "y"],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "one",
        "ONE",
        "two words",
        "two\x0bwords",
        "\x00",
    ]
    texts += ["É é é   ß 😀 é", "é é é   ß 😀 é"]
    texts += [
        "\n\t".join(passage).upper(),
        "\r\n".join(passage) + "\n\nthe end\n\nthe end\n \n \n",
    ]
    ids = list(range(-5, len(texts) - 5))
    random.Random(0).shuffle(ids)
    rows = list(zip(ids, texts, strict=True))
    rows += [rows[0], rows[0], rows[40], rows[-1], (2**62, texts[25])]
    rows += [
        (rows[1][0], texts[345]),
        (rows[2][0], " ".join(generate_words("same id", 80))),
    ]
    rows += [
        (None, texts[20]),
        (None, " ".join(generate_words("no id", 80))),
        (None, None),
    ]
    return rows


def as_rows(documents):
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if n % 9 == 0 else "xx",
            "a.b": "kept",
        }
        | {
            "n_chars": text and len(text) or None,
            **dict.fromkeys(COLLIDING_COLUMNS, "kept"),
        }
        for n, (doc_id, text) in enumerate(documents)
    ]
