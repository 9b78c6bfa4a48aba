import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal.llm import queries
from pointshoal.llm.licenses import (
    LicenseScanner,
    load_default_rules,
    parse_rules,
    iter_terms,
)
from tests.llm import brute_force, corpora
from tests.support import assert_rows, read_table_rows

BASE_RULES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SCANNER = LicenseScanner(load_default_rules())


def get_unsuppressed_labels(text, scanner=SCANNER):
    return [
        label
        for label, *_, suppressed in scanner.scan(text.encode())[1]
        if not suppressed
    ]


def brute_force_labels(text):
    """Return the unsuppressed labels by trying every rule at every word and comparing detections pairwise."""
    terms = [
        term.decode()
        for term, _ in iter_terms([word.encode() for word in brute_force.words(text)])
    ]
    padded_text = f" {' '.join(terms)} "
    detections = []
    for rank, rule in enumerate(SCANNER.rules):
        for match in re.finditer(f" (?=({rule.pattern}) )", padded_text, re.ASCII):
            start = padded_text.count(" ", 0, match.start())
            detections.append((rank, start, start + match[1].count(" ") + 1))

    def is_contained_in(a, b):
        return b[1] <= a[1] and a[2] <= b[2] and (a[1:] != b[1:] or b < a)

    selected = []
    for detection in sorted(
        a for a in detections if not any(is_contained_in(a, b) for b in detections)
    ):
        selected += [detection] * all(
            detection[2] <= other[1] or other[2] <= detection[1] for other in selected
        )
    labels = (
        SCANNER.rules[rank].label
        for rank, *_ in sorted(selected, key=lambda detection: detection[1])
    )
    return [label for label in labels if label != "none"]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.data())
def test_adjacent_notices_match_brute_force(data):
    rules = data.draw(st.lists(st.sampled_from(SCANNER.rules), max_size=5))
    text = " ".join(
        data.draw(st.from_regex(re.sub(r"\\S\+", "x", rule.pattern), fullmatch=True))
        for rule in rules
    )
    assert get_unsuppressed_labels(text) == brute_force_labels(text)


def test_notices_in_curly_quotes_are_labeled_but_not_counted_as_base_phrases(
    spark, tmp_path
):
    corpus_dir = corpora.write(
        tmp_path, documents=[(1, "“under the MIT license” \N{EM DASH} cc by nc")]
    )
    assert_rows(
        [queries.license_scan(spark, corpus_dir).first()[:-1]],
        [(1, 8, 1, 5, 5, "cc-by-nc", "cc-by-nc,mit")],
    )


def test_base_phrases_match_brute_force(spark, corpus):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        words = brute_force.words(doc["text"])
        matches = [
            (i, phrase)
            for phrase in BASE_RULES
            for i in range(len(words))
            if words[i] == phrase.split()[0]
        ]
        matches = [
            (i, phrase)
            for i, phrase in matches
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, base_labels = [i for i, _ in matches], {
            BASE_RULES[phrase] for _, phrase in matches
        }
        labels = (
            ",".join(sorted(label_set))
            for label_set in (
                base_labels,
                base_labels.union(brute_force_labels(doc["text"])),
            )
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc["doc_id"], len(words), len(matches), *start_bounds, *labels)
        )
    rows = queries.license_scan(spark, corpus).collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License v3.0", ["agpl-3"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (
            "GPLv2 or Apache License (Version 2.0). All Rights Reserved",
            ["gpl-2", "apache-2", "all-rights-reserved"],
        ),
        ("This is not released under the MIT License.", []),
        (
            "Tous droits réservés. Er kam mit dem Apache-Hubschrauber.",
            ["all-rights-reserved"],
        ),
        ("License: Apache-2.0. Licensed under Apache 2.0", ["apache-2", "apache-2"]),
        (
            "SPDX-License-Identifier: (MIT OR GPL-2.0-or-later) AND Apache-2.0",
            ["mit", "gpl-2", "apache-2"],
        ),
        (
            "under the “MIT License”, CC BY\N{EN DASH}SA and GPL\N{NO-BREAK SPACE}v3",
            ["mit", "cc-by-sa", "gpl-3"],
        ),
        ("submit licenses to the general public", []),
    ],
)
def test_detects_license_notices(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_containment_overrides_priority_and_priority_resolves_overlaps():
    scanner = LicenseScanner(
        parse_rules("[9]\ninner b b\nlate d c d\n[1]\nouter a a b c\necho x x x")
    )
    assert [
        get_unsuppressed_labels(text, scanner) for text in ("a b", "a b c", "a b c d")
    ] == [["inner"], ["outer"], ["late"]]
    assert [row[-3:] for row in scanner.scan(b"y x, x; x")[1]] == [
        (1, 3, False),
        (2, 4, True),
    ]


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(SCANNER.rules))
    text = data.draw(st.from_regex(re.sub(r"\\S\+", "x", rule.pattern), fullmatch=True))
    assert brute_force.words(text) == text.split(" ") and set(rule.keywords) & set(
        text.split()
    )
