"""Test license detection against a brute-force comparison of every passage with every template."""

import re
from itertools import compress, groupby, pairwise
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    replace_random_words,
    prose,
    read_sample_texts,
)
from yieldframe.llm import queries
from yieldframe.llm.license_templates import MIT, TEMPLATES
from yieldframe.llm.licenses import with_licenses

BOUNDARY_PATTERNS = (r"\n\n", r"[.!?]\s", r"\n", r"[.!?]\s|\n")


def pairs(text):
    text = re.sub(
        r" v\.? ?(?=\d)", " version ", text.lower().replace("https:", "http:")
    )
    text = re.sub(r"(spdx-license-identifier: [\w.-]*\w)", r"\1 spdx", text)
    return list(pairwise(re.findall(r"[^\W_]*[0-9]\.[0-9]+|[^\W_]+", text)))


def bigrams(text):
    return set(pairs(text))


def windows(text, templates):
    text_bigrams = pairs(text)
    for _, template_bigrams, required in templates:
        for position in (
            i for i, pair in enumerate(text_bigrams) if [pair] == required[-1:]
        ):
            start = position - template_bigrams.index(required[-1])
            yield set(text_bigrams[max(start, 0) : start + len(template_bigrams)])


def find_license_passages(text, known_bigrams):
    line_groups = groupby(
        text.split("\n"),
        lambda line: 2 * len(bigrams(line) & known_bigrams) >= len(bigrams(line)),
    )
    return [
        " ".join(lines) for is_license_text, lines in line_groups if is_license_text
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pruning_preserves_all_matches(spark, threshold):
    texts = [
        f"{prose(seed, 30)}\n{replace_random_words(license_text, seed % 3, seed)} {prose(seed, seed % 4)}\n\n{prose(seed, 5)}"
        for seed, (_, license_text, *_) in enumerate(TEMPLATES)
    ]
    templates = [
        (name, pairs(license_text), sum(map(pairs, phrases), []))
        for name, license_text, *phrases in TEMPLATES
    ]
    template_sets = [
        (name, set(template), set(required)) for name, template, required in templates
    ]
    expected = []
    known_bigrams = set().union(*(template for _, template, _ in template_sets))
    for text in texts:
        passages = {
            text,
            *find_license_passages(text, known_bigrams),
            *(
                part
                for pattern in BOUNDARY_PATTERNS
                for part in re.split(pattern, text)
            ),
        }
        doc_bigrams, min_overlap = bigrams(text), threshold / (2 - threshold) - 1e-9
        candidate_mask = (
            required <= doc_bigrams
            and len(template & doc_bigrams) >= min_overlap * len(template)
            for _, template, required in template_sets
        )
        best_matches = [
            min(
                (
                    -2 * len(passage & template) / (len(passage) + len(template)),
                    -len(passage & template),
                    name,
                )
                for name, template, required in template_sets
                if required <= passage
            )
            for passage in (
                *map(bigrams, passages),
                *windows(text, compress(templates, candidate_mask)),
            )
        ]
        findings = {}
        for neg_overlap, neg_dice, name in sorted(
            (neg_overlap, neg_dice, name)
            for neg_dice, neg_overlap, name in best_matches
            if -neg_dice >= threshold
        ):
            findings.setdefault(name, (name, -neg_dice, -neg_overlap))
        license_grants = [
            finding
            for name, finding in findings.items()
            if name != "all-rights-reserved"
        ]
        expected.append(license_grants or list(findings.values()))
    assert 0 < sum(map(bool, expected)) < len(texts)
    assert (
        column(
            with_licenses(create_documents_df(spark, texts), threshold=threshold),
            "licenses",
        )
        == expected
    )


def test_detects_common_license_notices(spark):
    cases = {
        "Copyright Example Ltd. All rights reserved.\n"
        + MIT.replace("\n", "\n * "): ["MIT"],
        "Copyright Example Ltd. All rights reserved.": ["all-rights-reserved"],
        "The code in this repository is licensed under the MIT License.": ["MIT"],
        "This work is licensed under CC BY-NC-SA 2.0": ["CC-BY-NC-SA-2.0"],
        "This work is licensed under CC BY-NC-SA 2.5": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) AND ISC": [
            "GPL-2.0",
            "ISC",
        ],
        "SPDX-License-Identifier: MIT-0": [],
        f"{prose(1)}. RELEASED under the MIT Licence! {prose(2)}": ["MIT"],
        "Licensed under the GNU General Public License v2": ["GPL-2.0"],
        "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "Licensed under the GNU General Public License, version": [],
        "She studied at MIT and lost her driving license under the bridge.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    scanned_df = with_licenses(create_documents_df(spark, list(cases)))
    assert [
        [finding.license for finding in findings]
        for findings in column(scanned_df, "licenses")
    ] == list(cases.values())
    assert column(scanned_df, "license") == [
        next(iter(names), None) for names in cases.values()
    ]


def test_detects_full_license_embedded_in_longer_file(spark):
    def embed_in_file(license_text, line_prefix, separator):
        spaced_text = re.sub(r"\n(?=\d\. )", "\n\n", license_text)
        return separator.join(
            [prose(1), spaced_text.replace("\n", f"\n{line_prefix}"), prose(2, 2000)]
        )

    longest_texts = {
        name: license_text
        for name, license_text, *_ in sorted(
            TEMPLATES, key=lambda template: len(template[1])
        )
    }
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT", "Apache-2.0", "GPL-3.0"]
    layouts = [("", "\n\n"), (" * ", "\n"), ("# ", "")]
    scanned_df = with_licenses(
        create_documents_df(
            spark,
            [
                embed_in_file(longest_texts[name], *layout)
                for name in names
                for layout in layouts
            ],
        )
    )
    assert column(scanned_df, "licenses") == [
        [(name, 1, len(bigrams(longest_texts[name])))]
        for name in names
        for _ in layouts
    ]


def test_system_license_files_match_only_their_own_license(spark):
    license_dir = Path("/usr/share/common-licenses")
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split()
    if not all((license_dir / name).exists() for name in names):
        pytest.skip(f"{license_dir} lacks some of the licences")
    scanned_df = with_licenses(
        create_documents_df(spark, [(license_dir / name).read_text() for name in names])
    )
    detected = [
        [finding.license for finding in findings]
        for findings in column(scanned_df, "licenses")
    ]
    assert detected == [[name if "." in name else f"{name}.0"] for name in names]


def test_custom_templates_and_inclusive_dice_threshold(spark):
    docs = create_documents_df(spark, ["a b c", "a b"])
    assert column(
        with_licenses(docs, [("house's own", "A, b; c d"), ("blank", "")]), "dice"
    ) == [0.8, None]
    assert column(
        with_licenses(docs, [("second", "a b c"), ("first", "a b c")]), "license"
    ) == ["first", None]
    assert column(with_licenses(docs, []), "dice") == [None, None]


def test_query_detects_sample_notices_without_python_udfs_or_joins(sample):
    scanned_df = queries.license_scan(sample.spark, sample.folder)
    has_notice = [
        bool(re.search("Licensed under|under the .* License|rights reserved", t))
        for t in read_sample_texts(sample)
    ]
    assert (
        any(has_notice)
        and [name is not None for name in column(scanned_df, "license")] == has_notice
    )
    assert not re.search(
        "Python|Arrow|Pandas|Join",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
