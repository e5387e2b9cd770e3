"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import assert_rows, get_physical_plan
from tickweave.llm import jobs, licenses


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_phrase_matches(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in licenses.PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.encode().split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def reference_template_matches(
    doc_id: int, text: str, threshold_percent: int
) -> list[tuple]:
    words = split_words(text)
    stride = licenses.block_stride(licenses.TEMPLATES)
    matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        block = words[start : start + 2 * stride]
        for template_id, template in enumerate(licenses.TEMPLATES):
            notice_words = split_words(template.notice)
            template_bigrams = set(zip(notice_words, notice_words[1:]))
            overlap = len(template_bigrams & set(zip(block, block[1:])))
            if 100 * overlap >= threshold_percent * len(template_bigrams):
                matches.append(
                    (
                        doc_id,
                        start,
                        template_id,
                        template.label,
                        overlap / len(template_bigrams),
                    )
                )
    return matches


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filters_have_no_false_negatives_on_corrupted_notices(spark, percent):
    rng, rows = random.Random(percent), []
    for doc_id in range(300):
        notice_words = " ".join(
            template.notice for template in rng.sample(licenses.TEMPLATES, 2)
        ).split()
        corrupted_text = " ".join(word for word in notice_words if rng.random() > 0.08)
        prefix = generate_prose(doc_id, rng.randrange(80))
        suffix = generate_prose(1, doc_id % 50)
        rows.append((doc_id, f"{prefix}\n{corrupted_text} {suffix}"))
    expected = [
        match for row in rows for match in reference_template_matches(*row, percent)
    ]
    assert len(expected) > 300
    assert_rows(
        licenses.find_matching_blocks(documents(spark, rows), threshold=percent / 100),
        expected,
    )


def test_sample_phrase_matches_equal_brute_force_search(spark, sample_dir):
    scan_df = jobs.license_scan(spark, sample_dir)
    rows = read_sample_table(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        scan_df.drop("labels", "score"),
        [reference_phrase_matches(*row) for row in rows],
    )


def test_assigns_labels_and_handles_edge_cases_without_python_udfs(spark, monkeypatch):
    plans, original_pin = [], licenses.pin
    monkeypatch.setattr(
        licenses,
        "pin",
        lambda df: plans.append(get_physical_plan(df)) or original_pin(df),
    )
    lgpl_notice = next(
        template.notice
        for template in licenses.TEMPLATES[::-1]
        if template.label == "lgpl"
    )
    expected_by_text = {
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 1.0),
        f"{generate_prose(1, 60_000)} Released\n# under the MIT license": ("mit", 1.0),
        "cc cc_by ALL\trights...Reserved all rights": ("cc-by,reserved", 1.0),
        lgpl_notice.replace("Public", "Pubic"): ("lgpl", 22 / 24),
        "Released under the BSD License. cc\N{NO-BREAK SPACE}by, ccby, cc byé": (
            "",
            0.0,
        ),
    }
    rows = [*enumerate(expected_by_text), *make_edge_case_rows()]
    scan_df = licenses.scan_licenses(documents(spark, rows))
    label_scores = [expected_by_text.get(row[1], ("", 0.0)) for row in rows]
    assert_rows(
        scan_df,
        [
            reference_phrase_matches(*row[:2]) + label_score
            for row, label_score in zip(rows, label_scores)
        ],
    )
    assert not re.search(
        "EvalPython|MapIn|InPandas|InArrow",
        "".join([*plans, get_physical_plan(scan_df)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
