import random
import re
import time
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.spying import parquet_writes
from towerlake.llm import licenses, queries
from towerlake.llm.license_templates import TEMPLATES

LICENSE_BY_LINE = {
    "All rights reserved.": "all-rights-reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def scan_texts(spark, texts, **options):
    results = licenses.scan_licenses(
        documents(spark, enumerate(texts)), **options
    ).collect()
    return [row for row in sorted(results, key=lambda row: row.doc_id)]


def test_every_template_matches_only_its_license_at_any_offset(spark):
    cases = [
        (
            name,
            offset,
            f"{generate_text(1, offset)} {text.upper()} {generate_text(2, 7 * offset)}",
        )
        for name, text in TEMPLATES
        for offset in range(5)
    ]
    for (name, offset, _), row in zip(
        cases, scan_texts(spark, [text for *_, text in cases])
    ):
        assert row.licenses == [name]
        assert (row.matches[0].containment, row.matches[0].first_word) == (1, offset)


def test_edited_notice_reports_exact_containment(spark):
    rng = random.Random(0)
    notice = [f"clause{n}" for n in range(101)]
    # Deliberately corrupt the copies. Edits are never adjacent, so each one removes two of the 100 shingles.
    edits_per_doc = [set(rng.sample(range(1, 100, 2), n % 12)) for n in range(60)]
    texts = [
        " ".join(
            [
                generate_text(3, 20),
                *(
                    "other" if i in edit_positions else word
                    for i, word in enumerate(notice)
                ),
            ]
        )
        for edit_positions in edits_per_doc
    ]
    for edit_positions, row in zip(
        edits_per_doc, scan_texts(spark, texts, templates=[("own", " ".join(notice))])
    ):
        expected = (
            [pytest.approx(1 - len(edit_positions) / 50)]
            if len(edit_positions) <= 7
            else []
        )
        assert [match.containment for match in row.matches] == expected


def test_unknown_version_falls_back_to_license_family(spark):
    templates_by_name = dict(TEMPLATES)
    cases = {
        "under the GNU General Public License, version 1": "GPL-like",
        "under the GNU General Public License, version of your choice": "GPL-like",
        "under the GNU Affero General Public License, version 1": "AGPL-like",
        "under the GNU Lesser General Public License, version 2 only": "LGPL-like",
        templates_by_name["GPL-3.0"].replace("version 3", "version 1"): "GPL-like",
        templates_by_name["Apache-2.0"].replace("2.0", "1.1"): "Apache-like",
        templates_by_name["GPL-3.0"].replace("This program", "This library"): "GPL-3.0",
    }
    assert [row.licenses for row in scan_texts(spark, cases)] == [
        [name] for name in cases.values()
    ]


def test_edited_notice_containment_matches_brute_force_sliding_window(spark):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def brute_force_containment(text):
        words, scores = tokenize(text), [0]
        for template_words in (tokenize(template) for _, template in templates):
            template_shingles, padding = set(pairwise(template_words)), int(
                len(template_words) * 0.15
            )
            windows = (
                words[max(0, pos - padding) : pos + len(template_words) + padding]
                for pos in range(len(words))
            )
            scores += [
                len(template_shingles.intersection(pairwise(window)))
                / len(template_shingles)
                for window in windows
            ]
        return [max(scores)] if max(scores) >= 0.85 else []

    # Deliberately corrupt the copies by deleting, replacing or inserting words.
    rng = random.Random(1)
    templates = [("any", text) for _, text in TEMPLATES if len(text) > 150]
    texts = []
    for seed in range(200):
        words = tokenize(rng.choice(templates)[1])
        for pos in rng.sample(range(len(words)), seed % 6):
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            " ".join(
                [generate_text(seed, seed % 13), *words, generate_text(seed, seed % 7)]
            )
        )
    expected = list(map(brute_force_containment, texts))
    results = scan_texts(spark, texts, templates=templates)
    assert [[match.containment for match in row.matches] for row in results] == expected
    assert [] in expected and [1] in expected


def test_scan_time_is_at_most_linear_in_notices_per_document(spark):
    def time_scan(n_notices):
        start = time.perf_counter()
        (row,) = scan_texts(spark, ["All rights reserved. " * n_notices])
        assert [match.first_word for match in row.matches] == list(
            range(0, 3 * n_notices, 3)
        )
        return time.perf_counter() - start

    assert 10 * time_scan(4_000) > time_scan(40_000)


@pytest.mark.parametrize("threshold", [0.6, 0.85, 1.0])
def test_lsh_bands_meet_target_recall(threshold):
    for config in licenses.WINDOW_CONFIGS:
        assert (
            1 - (1 - config.collision(threshold)) ** config.bands(threshold)
            >= licenses.TARGET_RECALL
        )


def test_handles_edge_case_rows_near_misses_and_empty_input(spark):
    multi_license_text = f"All rights reserved.\n{EDGE_CASE_TEXTS[-1]}\nReleased under the MIT License. All rights reserved"
    near_misses = [
        "reserved: all rights",
        "under the bridge is the MIT License office",
        "CC BY-XY 4.0",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *near_misses]),
        (None, multi_license_text),
        (50, "all rights reserved"),
        (50, "all rights reserved"),
        (50, ""),
    ]
    result_df = licenses.scan_licenses(documents(spark, rows))
    assert result_df.count() == len(rows)
    expected = [(50, ["all-rights-reserved"])] * 2 + [
        (None, ["MIT", "all-rights-reserved"])
    ]
    assert (
        collect_sorted_rows(result_df.where("size(matches) > 0"), "doc_id", "licenses")
        == expected
    )
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="three words"):
        licenses.scan_licenses(documents(spark, []), [("short", "two words")])


def test_query_detects_license_lines_without_python_udfs(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    expected = {
        doc.doc_id: sorted(
            name for line, name in LICENSE_BY_LINE.items() if line in doc.text
        )
        for doc in docs
    }
    with parquet_writes() as writes:
        result_df = queries.license_scan(spark, data_dir)
    assert not any(re.search("Python|Pandas|Arrow", write.plan) for write in writes)
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "licenses").collect()) == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
