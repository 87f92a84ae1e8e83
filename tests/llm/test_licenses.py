"""License signatures: the rules themselves, and scans of made-up texts."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightrisk.llm import licenses
from flightrisk.llm.license_rules import BASE_RULES, RULES, parse_rules

SCHEMA = "doc_id long, text string, label string, start long"


@settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_passes_the_filters_before_it(data):
    rule = data.draw(st.sampled_from(parse_rules(RULES) + BASE_RULES))
    match = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
    assert rule.keyword in match and any(stem in match for stem in licenses.STEMS)


def scan(spark, rows):
    found = licenses.find_licenses(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    return sorted((r.doc_id, r.start, r.size, r.label, r.base, r.kept) for r in found if r.label), {r.doc_id: r.n_words for r in found}


def test_stronger_and_longer_matches_cover_others(spark):
    found, counts = scan(spark, [(1, "GNU General Public License, version 3"), (2, "SPDX-License-Identifier: (MIT)"),
                                 (3, "the MIT\nLicense mit-license"), (4, "permit license"), (5, None), (6, ""), (7, "é ß9")])
    assert found == [(1, 0, 6, "gpl-3.0", False, True), (1, 1, 3, "gpl", True, False), (2, 0, 4, "mit", False, True),
                     (3, 0, 3, "mit", False, True), (3, 1, 2, "mit", True, False), (3, 3, 2, "mit", False, True),
                     (3, 3, 2, "mit", True, True)]
    assert counts == {1: 6, 2: 4, 3: 5, 4: 2, 5: 0, 6: 0, 7: 2}


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_count_once_and_long_texts_whole(spark, copies):
    text = "word " * 100_000 + "Apache License " * 5_000
    found, counts = scan(spark, [(1, text)] * copies)
    assert sum(base for *_, base, _ in found) == 5_000 and counts == {1: 110_000}
    assert min(found)[1] == 100_000 and max(found)[1] == 109_998


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
