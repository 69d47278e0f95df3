import re
from itertools import groupby
from textwrap import fill, indent

import pytest

from stayledger.llm.license_templates import TEMPLATES
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    mutate_text,
    get_executed_plan,
    make_prose,
    with_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_matches(
    text: str, templates: dict, min_percent: int
) -> list[tuple[str, float]]:
    """Return matching licenses and Dice scores by comparing every passage with every template, without pruning."""
    best_neg_scores, lines = {}, text.split("\n")
    vocabulary = set().union(
        *(bigrams(template) for texts in templates.values() for template in texts)
    )
    runs = groupby(
        lines, lambda line: 2 * len(bigrams(line) & vocabulary) >= len(bigrams(line))
    )
    blocks = [" ".join(run) for is_candidate, run in runs if is_candidate]
    for passage_bigrams in map(bigrams, [text, *text.split("\n\n"), *lines, *blocks]):
        matches = [
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, texts in templates.items()
            for template_bigrams in map(bigrams, texts)
            if 200 * len(passage_bigrams & template_bigrams)
            >= min_percent * (len(passage_bigrams) + len(template_bigrams))
        ]
        for neg_score, name in sorted(matches)[:1]:
            best_neg_scores[name] = min(neg_score, best_neg_scores.get(name, 0))
    return [
        (name, -neg_score)
        for neg_score, name in sorted(
            (neg_score, name) for name, neg_score in best_neg_scores.items()
        )
    ]


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_pruned_scan_matches_brute_force(spark, min_percent):
    templates = {
        f"L{seed}": [make_prose(size, seed % 3) for size in (4 + seed, 9 * seed + 12)]
        for seed in range(8)
    }
    passages = [
        mutate_text(make_prose(2 + seed % 90, seed % 3), seed % 2, seed)
        for seed in range(300)
    ]
    texts = [
        *passages,
        *(
            f"{a}\n{b}\n\n{c}"
            for a, b, c in zip(passages, passages[17:], passages[250:])
        ),
    ]
    texts += [
        f"{make_prose(30, 9)}\n{fill(passage, 60)}\n{make_prose(30, 8)}"
        for passage in passages[::5]
    ]
    actual = collect_by_doc_id(
        scan_licenses(make_documents(spark, texts), templates, min_percent), "licenses"
    )
    assert actual == {
        doc_id: brute_force_matches(text, templates, min_percent)
        for doc_id, text in enumerate(texts)
    }


def test_identifies_licenses_in_files_comments_and_lines(spark):
    header = indent(fill(TEMPLATES["Apache-2.0"][0], 70), "# ")
    cases = {
        "Copyright (c) 2020 A. Holder\n\n"
        + TEMPLATES["MIT"][0].replace(". ", ".\r\n\r\n"): "MIT",
        TEMPLATES["BSD-2-Clause"][0]: "BSD-2-Clause",
        TEMPLATES["BSD-3-Clause"][0].replace(
            "the copyright holder", "Some Company"
        ): "BSD-3-Clause",
        f"{header}\n\n{make_prose(500, 1)}": "Apache-2.0",
        f"{header}\n{make_prose(500, 1)}": "Apache-2.0",
        "\n\n".join(
            [make_prose(300, 4), *TEMPLATES["MIT"][0].split(". "), make_prose(300, 5)]
        ): "MIT",
        "This work is licensed under the Unheard-of License.": None,
        f"{make_prose(200_000, 2)}\n** DISTRIBUTED under the GNU General Public Licence (version 2) **": "GPL-2.0",
        f"Copyright 2019 Some Company Ltd. All rights reserved.\n{make_prose(40, 3)}": "LicenseRef-All-Rights-Reserved",
        "She was released under the supervision of a doctor, without her driving license.": None,
    }
    assert collect_by_doc_id(
        scan_licenses(make_documents(spark, cases)), "license"
    ) == dict(enumerate(cases.values()))


def test_handles_edge_case_rows(spark):
    templates = {
        "B": ["one two three"],
        "A": ["One, two, three!"],
        "C": ["it's \\ four five", "word"],
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three",
        "one two three",
        "it's four five",
        "one two three",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [*range(7), 7, 7, 7, None]),
        "license",
        "n",
        "dice",
        "plain",
    )
    actual = (
        scan_licenses(docs, templates)
        .select("license", "dice", "licenses", "plain")
        .collect()
    )
    assert actual == [(None, None, [], "plain")] * 7 + [
        (name, 1, [(name, 1)], "plain") for name in "AACA"
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_detects_sample_notices_without_python_udfs(spark, sample_dir):
    licenses = document_licenses(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Join|Cartesian|Aggregate", get_executed_plan(licenses)
    )
    actual = collect_by_doc_id(licenses, "array_sort(licenses.license)")
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    assert actual == {
        doc_id: sorted(name for notice, name in NOTICES.items() if notice in text)
        for doc_id, text in texts.items()
    }
