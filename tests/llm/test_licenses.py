import itertools
import re
import textwrap

import pytest

from starsift.llm import queries
from starsift.llm.license_templates import TEMPLATES, TEXT_TEMPLATES, Template
from starsift.llm.licenses import scan_licenses
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


def dice(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        {*zip(words, words[1:])} for words in (left.split(), right.split())
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_pruning_preserves_all_matches(spark, percent):
    generator = TextGenerator(1, size=60)
    templates = [
        Template(f"L{size}", generator.text(size))
        for size in (2, 4, 9, 20, 21, 50, 120)
    ]
    texts = {
        i: generator.edited(
            f"{generator.choice(templates).text} {generator.text(i % 7 + 3)}", i % 4
        )
        for i in range(300)
    }
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), templates, percent)
    )
    best_scores = {
        doc_id: max(dice(text, template.text) for template in templates)
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: score if score >= percent / 100 else 0
        for doc_id, score in best_scores.items()
    }
    assert {doc_id: row.dice for doc_id, row in actual.items()} == pytest.approx(
        expected
    )
    assert 50 < sum(map(bool, expected.values())) < 250


def test_detects_embedded_notices_and_full_licenses(spark):
    filler = TextGenerator().text(200)
    mit_text = " ".join(TEXT_TEMPLATES[0].text.split())
    texts = {
        1: f"{filler}\nRELEASED under the mit licence!\n{filler}",
        2: f"{filler}. Licensed under CC BY-NC 4.0. {filler}",
        3: "Copyright (c) 2020 Some Body\n\n"
        + re.sub(r"(.{60}\S*) ", r"# \1\n", mit_text),
        4: f"© 1999 Some Body. All rights reserved.\n{filler}\nSPDX-License-Identifier: ISC",
        5: f"{filler} the license of the pilot was released by the court {filler}",
    }
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    expected = [["MIT"], ["CC-BY-NC-4.0"], ["MIT"], ["All-Rights-Reserved", "ISC"], []]
    assert [actual[doc_id].licenses for doc_id in texts] == expected
    assert [actual[doc_id].dice for doc_id in texts] == [1, 1, 1, 1, 0]
    assert actual[4].license == "ISC"


def test_detects_line_wrapped_licenses_in_long_documents(spark):
    filler = textwrap.fill(TextGenerator().text(300), 78)
    texts = {}
    expected = {}
    for template in TEXT_TEMPLATES:
        paragraphs = re.split(r"(?<=[a-z][.:]) ", " ".join(template.text.split()))
        spaced = "\n\n".join(textwrap.fill(paragraph, 78) for paragraph in paragraphs)
        wrapped = textwrap.fill(template.text, 78)
        for license_text in spaced, wrapped, textwrap.indent(wrapped, "# "):
            expected[len(texts)] = template.license, 1, [template.license]
            texts[len(texts)] = f"{filler}\n{license_text}\n{filler}"
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(
            scan_licenses(make_documents_df(spark, texts))
        ).items()
    } == expected


def test_distinguishes_adjacent_licenses(spark):
    filler = TextGenerator().text(300)
    bsd2_text, bsd3_text = (
        template.text
        for template in TEXT_TEMPLATES
        if template.license.startswith("BSD")
    )
    snippets = {
        1: f"All rights reserved.\n{bsd2_text}\n{bsd3_text}\n{TEXT_TEMPLATES[0].text}",
        2: f"{bsd3_text}\n{bsd3_text}",
        3: "This work is licensed under the GNU General Public License,\nversion 3.",
        # Synthetic case: a license interrupted by many repetitions of the same line.
        4: bsd2_text.replace(
            " THIS SOFTWARE IS", "\nnext page" * 1_000 + "\nTHIS SOFTWARE IS"
        ),
        5: "Released under the MIT License.\n" * 2_000,
    }
    texts = {
        doc_id: f"{filler}\n{snippet}\n{filler}" for doc_id, snippet in snippets.items()
    }
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        1: ["All-Rights-Reserved", "BSD-2-Clause", "BSD-3-Clause", "MIT"],
        2: ["BSD-3-Clause"],
        3: ["GPL-3.0"],
        4: ["BSD-2-Clause"],
        5: ["MIT"],
    }


@pytest.mark.parametrize("percent, vocabulary", [(50, 60), (80, 60), (80, 5)])
def test_pruning_preserves_line_range_matches(spark, percent, vocabulary):
    generator = TextGenerator(2, size=vocabulary)
    texts = {}
    expected = {}
    templates = [Template(f"L{size}", generator.text(size)) for size in (4, 9, 20, 45)]
    for doc_id in range(100):
        injected_license = generator.edited(
            generator.choice(templates).text, doc_id % 4
        )
        words = f"{generator.text(doc_id % 30)} {injected_license} {generator.text(doc_id % 23)}".split()
        texts[doc_id] = "".join(word + generator.choice("    \n") for word in words)
        lines = texts[doc_id].split("\n")
        passages = [
            " ".join(lines[start:end])
            for start, end in itertools.combinations(range(len(lines) + 1), 2)
        ]
        best_score = max(
            dice(passage, template.text)
            for passage in passages
            for template in templates
        )
        expected[doc_id] = best_score if best_score >= percent / 100 else 0
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), templates, percent)
    )
    assert {doc_id: row.dice for doc_id, row in actual.items()} == pytest.approx(
        expected
    )
    assert 20 < sum(map(bool, expected.values())) < 100


def test_each_template_matches_its_own_license(spark):
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, {i: template.text for i, template in enumerate(TEMPLATES)}
            )
        )
    )
    assert [actual[i].license for i in range(len(TEMPLATES))] == [
        template.license for template in TEMPLATES
    ]


def test_breaks_ties_by_license_name(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free for all."),
        Template("C", ""),
    ]
    assert scan_licenses(
        make_documents_df(spark, {1: "free for all"}), templates
    ).first().licenses == ["A"]


def test_scans_sample_documents_without_python_udfs(spark, medium_dir):
    result_df = queries.license_scan(spark, medium_dir)
    expected_ids = {
        doc_id
        for doc_id, text in read_sample_column(medium_dir).items()
        if re.search("icense|rights res", text)
    }
    assert {
        doc_id for doc_id, row in collect_by_id(result_df).items() if row.license
    } == expected_ids
    assert not re.search(
        "Python|Arrow|RDD", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    actual = {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(scan_licenses(odd_docs)).items()
    }
    assert actual == dict.fromkeys(odd_texts, (None, 0, []))
    assert scan_licenses(no_docs).collect() == []
