import random

import pytest

from shopheat.llm.decontamination import (
    ContainmentSearchConfig,
    find_contamination,
    remove_contaminated,
)
from shopheat.llm.queries import benchmark_contamination
from shopheat.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    normalised_words,
    random_text,
    ngrams,
    sorted_rows,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(rows: list[tuple], items: list[tuple], threshold: float) -> list[tuple]:
    tokenized = [(item_id, normalised_words(text)) for item_id, text in items]
    item_ngrams = [
        (item_id, set(ngrams(words, min(5, len(words)))))
        for item_id, words in tokenized
        if words
    ]
    ngram_sizes = {min(5, len(words)) for _, words in tokenized if words}
    expected = []
    for doc_id, text in rows:
        doc_ngrams = {
            gram for n in ngram_sizes for gram in ngrams(normalised_words(text), n)
        }
        containments = [
            (item_id, len(grams & doc_ngrams) / len(grams))
            for item_id, grams in item_ngrams
        ]
        matches = {
            item_id: score for item_id, score in containments if score >= threshold
        }
        matched_ids = sorted(matches, key=lambda item_id: (item_id is None, item_id))
        expected.append(
            (doc_id, bool(matches), matched_ids, max(matches.values(), default=0.0))
        )
    return expected


def make_edge_case_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(11)
    items = [
        (size, random_text(rng, size)) for size in (2, 5, 6, 9, 14, 21, 37, 70, 300)
    ]
    texts = [
        f"{random_text(rng, rng.randrange(400))} {apply_random_edits(rng, text, n_edits)} "
        + random_text(rng, rng.randrange(9))
        for _, text in items
        for n_edits in (0, 1, 1, 2, 4, 9)
    ]
    words = items[-1][1].split()
    chunks = (" ".join(words[start : start + 40]) for start in range(0, 300, 40))
    texts.append(" ".join(f"{chunk} {random_text(rng, 900)}" for chunk in chunks))
    texts += [
        random_text(rng, 100_000) + "\n" + items[4][1].upper().replace(" ", ", "),
        None,
        "",
        "...",
    ]
    texts.append(items[3][1].rpartition(" ")[0])
    rows = [*enumerate(texts), (0, texts[0]), (0, "clean")]
    rows += [(None, items[5][1]), (None, "a b c d e f")]
    return rows, [
        *items,
        items[3],
        (None, "a b c d e f"),
        (400, None),
        (401, ""),
        (402, "?!"),
    ]


@pytest.mark.parametrize(
    "search",
    [
        ContainmentSearchConfig(),
        ContainmentSearchConfig(min_containment=0.5, index_chars=1000),
    ],
)
def test_contamination_matches_brute_force_with_single_or_multiple_indexes(
    spark, search
):
    rows, items = make_edge_case_tables()
    corpus = documents(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = brute_force(rows, items, search.min_containment)
    assert sorted_rows(find_contamination(corpus, benchmark, search)) == sorted_rows(
        expected
    )
    decontaminated = remove_contaminated(corpus, benchmark, search)
    clean = [row for row, result in zip(rows, expected, strict=True) if not result[1]]
    assert decontaminated.columns == corpus.columns
    assert sorted_rows(decontaminated.select("doc_id", "text")) == sorted_rows(clean)


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force(
        rows, read_corpus_table(spark, medium_dir, "benchmark").collect(), 0.8
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert sorted_rows(benchmark_contamination(spark, medium_dir)) == sorted_rows(
        expected
    )


def test_empty_tables(spark):
    corpus = documents(spark, [(1, "a b")])
    empty_benchmark = table(spark, [], ITEMS_SCHEMA)
    assert sorted_rows(find_contamination(corpus, empty_benchmark)) == [
        (1, False, [], 0.0)
    ]
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
