import itertools
import random
from collections import Counter

import pytest

from shopheat.llm.licences import (
    LicenceTemplate,
    scan_licences,
    load_standard_templates,
)
from shopheat.llm.queries import licence_matches
from shopheat.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    normalised_words,
    random_text,
    ngrams,
    sorted_rows,
)


def best_dice(text: str, template: str) -> float:
    target, bigrams = (
        ngrams(normalised_words(source), 2) for source in (template, text)
    )
    passages = (
        bigrams[a:b] for a, b in itertools.combinations(range(len(bigrams) + 1), 2)
    )
    ratios = (
        (Counter(p) & Counter(target)).total() / (len(p) + len(target))
        for p in passages
    )
    return 2 * max(ratios, default=0)


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(9)
    templates = [
        LicenceTemplate(f"L{size}", random_text(rng, size, 4)) for size in (7, 12, 25)
    ]
    rows = [(doc_id, random_text(rng, rng.randrange(30), 4)) for doc_id in range(150)]
    actual = (
        scan_licences(documents(spark, rows), templates, min_dice)
        .orderBy("doc_id")
        .collect()
    )
    best_scores = [
        max(best_dice(text, template.text) for template in templates)
        for _, text in rows
    ]
    assert 10 < sum(dice >= min_dice for dice in best_scores) < 140
    expected = [
        pytest.approx(dice) if dice >= min_dice else None for dice in best_scores
    ]
    assert [row.dice for row in actual] == expected


def test_every_template_is_recognised_inside_a_source_comment(spark):
    templates = load_standard_templates()
    comments = (
        f"int x;\n/* {text.upper()} */ y".replace("\n", "\n * ")
        for _, text in templates
    )
    actual = (
        scan_licences(documents(spark, list(enumerate(comments))))
        .orderBy("doc_id")
        .collect()
    )
    licence_names = [[match.licence for match in row.matches] for row in actual]
    assert licence_names == [[template.licence] for template in templates]


def test_scan_handles_edge_cases(spark):
    mit_text = load_standard_templates()[0].text.replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "ACME"
    )
    mixed_text = "All rights reserved. Offered under the MIT licence."
    rows = [(1, None), (2, ""), (None, mit_text), (3, mixed_text), (3, mixed_text)]
    rows.append((4, "Held under the XYZ License."))
    rows.append((5, "of the " * 200_000 + "Licensed under CC BY-NC 4.0."))
    actual = scan_licences(documents(spark, rows)).select(
        "doc_id", "licence", "matches.licence"
    )
    expected = [(1, None, []), (2, None, []), (None, "MIT", ["MIT"]), (4, None, [])]
    expected += [(3, "MIT", ["MIT", "All-Rights-Reserved"])] * 2
    expected.append((5, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]))
    assert sorted_rows(actual) == sorted_rows(expected)
    assert scan_licences(documents(spark, [])).isEmpty()
    assert (
        scan_licences(documents(spark, rows), [])
        .filter("licence IS NOT NULL")
        .isEmpty()
    )


def test_sample_documents_match_exactly_when_they_declare_a_licence(spark, medium_dir):
    corpus_df = read_corpus_table(spark, medium_dir, "documents")
    joined_df = licence_matches(spark, medium_dir).join(corpus_df, "doc_id")
    has_licence = (
        "text RLIKE 'MIT License|License, [Vv]ersion|CC BY-NC 4|All rights reserved'"
    )
    assert {
        tuple(row) for row in joined_df.selectExpr("dice > 0", has_licence).collect()
    } == {
        (True, True),
        (None, False),
    }
