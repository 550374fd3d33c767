"""Small test corpora. All text is synthetic."""

import random

from holdfast.runtime import create_small_table

# Extra input columns whose names collide with those the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "digest",
    "position",
    "draw",
    "lines",
    "runs",
    "first",
    "score",
    "weight",
    "group",
    "a.b",
)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th er on an ing wh ed",
    "de": "sch ung keit ö ei tz ach",
    "ru": "ни ка ство ов ля ый же",
}


def generate_text(seed, num_words, lang="en"):
    """Generate random pseudo-words that resemble the given language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from a list of texts or ``(doc_id, text[, lang])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    extra_columns = CLASHING_COLUMNS if clashing else ()
    full_rows = [
        (doc_id, text, *(lang or ["en"]), None, text and len(text) or 0, *extra_columns)
        for doc_id, text, *lang in rows
    ]
    return create_small_table(
        spark,
        full_rows,
        SCHEMA + "".join(f", `{name}` string" for name in extra_columns),
    )


LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(800))

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\n\x0b\x0c\r ", "de"),
    (4, "12345 !!! \x00", "en"),
    (5, "One", None),
    (
        6,
        "ÉCOLE École école \xa0 𝔘𝔫𝔦 漢字 <|endoftext|> it's  two  spaces \n\n end ",
        "en",
    ),
    (7, generate_text(7, 40), "en"),
    (7, generate_text(7, 40), "en"),
    (7, generate_text(70, 40, "de"), "de"),
    (None, generate_text(8, 40), "en"),
    (None, generate_text(9, 40, "de"), "de"),
    (-(2**63), generate_text(10, 40), "en"),
    (2**63 - 1, LONG_TEXT, "en"),
]


def make_edge_case_documents(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


def tokenize_text(text):
    """Lowercase A-Z, split on ASCII whitespace and append an end token."""
    return [*(text or "").encode().lower().split(), "end"]
