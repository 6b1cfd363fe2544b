import re
import textwrap
from random import Random

import pytest

from dropmart.llm.license_templates import TEMPLATES, LicenseTemplate
from dropmart.llm.licenses import scan_licenses
from tests.comparing import executed_plan
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.rows import collect_sorted


def dice_coefficient(left_tokens, right_tokens):
    a, b = (set(zip(tokens, tokens[1:])) for tokens in (left_tokens, right_tokens))
    return 2 * len(a & b) / (len(a) + len(b))


def test_length_filter_has_no_false_negatives(spark):
    random = Random(6)
    template_tokens = [words(random, size) for size in (3, 5, 9, 13, 30, 31, 100, 301)]
    texts = []
    for tokens in template_tokens:
        for size in range(len(tokens) // 2, 2 * len(tokens), 1 + len(tokens) // 40):
            texts.append((tokens + words(random, len(tokens)))[:size])
    templates = [
        LicenseTemplate(f"L{n}", " ".join(tokens))
        for n, tokens in enumerate(template_tokens)
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        best_score, name = max(
            (dice_coefficient(text, tokens), f"L{n}")
            for n, tokens in enumerate(template_tokens)
        )
        match = (name, pytest.approx(best_score)) if best_score >= 0.8 else (None, None)
        expected.append((doc_id, *match))
    licenses_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates
    )
    assert collect_sorted(licenses_df, "doc_id", "license", "dice") == expected


def test_each_template_matches_its_own_license(spark):
    licenses_df = scan_licenses(
        documents(spark, enumerate(text for _, text in TEMPLATES))
    )
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)]
    assert collect_sorted(licenses_df, "doc_id", "license", "dice") == expected
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", executed_plan(licenses_df)
    )


def test_detects_licenses_in_files_headers_and_lines(spark):
    body = generate_text(Random(7), 300)
    mit_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    mpl_header = textwrap.fill(
        TEMPLATES[-1].text, 40, initial_indent="// ", subsequent_indent="// "
    )
    # The copyright holders are fictional.
    rows = [
        (
            1,
            "MIT License\r\n\r\nCopyright (c) 2020 Some One\r\n\r\n"
            + mit_text.replace(":", ":\n\n"),
        ),
        (2, f"{mpl_header}\n//\n{body}"),
        (
            3,
            f"{body}\nreleased under the MIT licence\n{body}\nLicensed under CC BY-NC 4.0.",
        ),
        (4, f"{body}\nCopyright 2021 Example Ltd. All Rights Reserved."),
        (5, f"{body}\nThe licence fee is released under protest."),
    ]
    licenses_df = scan_licenses(
        with_clashing_columns(documents(spark, rows + edge_case_rows()))
    )
    assert collect_sorted(
        licenses_df.where("license IS NOT NULL"), "doc_id", "licenses"
    ) == [
        (1, ["MIT"]),
        (2, ["MPL-2.0"]),
        (3, ["CC-BY-NC-4.0", "MIT"]),
        (4, ["LicenseRef-All-Rights-Reserved"]),
    ]
    assert collect_sorted(licenses_df.where("license IS NULL"), "licenses") == [
        ([],)
    ] * (len(edge_case_rows()) + 1)


def test_detects_licenses_across_paragraphs_and_within_lines(spark):
    body = generate_text(Random(8), 600)
    notices = [
        ("MIT", "Released under the MIT License. See LICENSE for details."),
        ("CC-BY-4.0", "Home | About us | Licensed under CC BY 4.0 | Contact"),
    ]
    for name, text in TEMPLATES:
        multi_paragraph_text = re.sub(r"\n(?=\d\. |THIS SOFTWARE)", "\n\n", text)
        notices += [
            (name, f"\n\n{multi_paragraph_text}\n\n"),
            (name, " ".join(text.split()) + "."),
        ]
    rows = [
        (doc_id, f"{body} {text} {body}") for doc_id, (_, text) in enumerate(notices)
    ]
    licenses_df = scan_licenses(documents(spark, rows * 2))
    expected = [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(notices)]
    assert collect_sorted(licenses_df) == sorted(expected * 2)


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert collect_sorted(scan_licenses(documents(spark, [(1, "a b")]), [])) == [
        (1, None, None, [])
    ]
