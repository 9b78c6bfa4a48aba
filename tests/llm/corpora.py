"""Small test corpora that cover edge cases. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion wh".split(),
    "de": "sch ung keit ein ver ge ä ö ü ß pf tz lich".split(),
    "fr": "eau é è ç que oi ment aux eux ier elle ou".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
CONFLICTING_COLUMN_NAMES = "count hash document fingerprint position row first _salt _range a.b words line length".split()


def prose(seed, n_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_benchmark_rows():
    long_item = prose("item", 30)
    return [
        (2, long_item),
        (10, long_item.upper()),
        (3, "Zork, quux?"),
        (3, "Zork, quux?"),
        (4, "la " * 15),
        (5, None),
        (6, "?!"),
        (None, "plugh"),
        (7, "Érudit"),
    ]


def make_document_rows():
    labeled_texts = [
        (prose(n, 40 + 7 * n, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    benchmark_words = prose("item", 30).split()
    original = prose("original", 900)
    texts = [
        *[
            None,
            "",
            " \t\n",
            "\n\n",
            "12 345 !?",
            "a",
            "É",
            "\N{GRINNING FACE} <|endoftext|> x",
            "one two",
        ],
        *[original, original, original.upper(), original + " more", f"new {original}"],
        *(
            f"  Subscribe to our LETTER \r\n{prose(-n, 30)}\nshort\nsubscribe to our letter"
            for n in range(1, 30)
        ),
        "Überall dieselbe Zeile\nüberall dieselbe zeile\nÜBERALL DIESELBE ZEILE",
        "ÜBERALL DIESELBE ZEILE\n\xa0Überall dieselbe Zeile",
        f"{prose('a', 20)} {'; '.join(benchmark_words[3:16])} {prose('b', 20)} ZORK quux",
        " ".join(benchmark_words[:9]) + " érudit",
        "la " * 40 + "plugh Érudit",
        "Released under the MIT License. CC BY-NC-SA 4.0, and again cc/by/nc; Apache License, Version 2.0",
        prose("long", 30_000),
        "x" * 30_000,
    ]
    rows = [
        (3 * n - 20, *row)
        for n, row in enumerate(labeled_texts + [(text, None) for text in texts])
    ]
    duplicate_id_rows = [rows[0], rows[0], (rows[1][0], prose("twin", 50), "en")]
    duplicate_id_rows += [(None, original, None), (None, "no id here", None)]
    return [
        (*row, None, row[1] and len(row[1]) or 0) for row in rows + duplicate_id_rows
    ]


def make_page_rows():
    page = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Caf&eacute; &amp; more</p></article>"
    return [
        *((page_id, f"http://example.com/{page_id}", page) for page_id in range(20)),
        (19, "http://example.com/19", page),
        (None, None, page),
        (None, "", "<p>alone"),
        (30, "http://example.com/é \r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (31, None, None),
        (32, None, ""),
        (33, "http://example.com/long", f"<main>{f'<p>{prose(0, 50)}' * 2_000}"),
    ]


def write(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
