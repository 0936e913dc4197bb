import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopheat.llm import set_join
from shopheat.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_near_duplicate_links,
    remove_near_duplicates,
)
from shopheat.llm.queries import jaccard_components
from shopheat.llm.tables import read_corpus_table, store
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    plain_words,
    random_text,
    ngrams,
    sorted_rows,
)


def shingle_set(text: str | None, width: int) -> set:
    words = plain_words(text)
    return set(ngrams(words, min(width, len(words)))) if words else set()


def brute_force_roots(sets: list[set], threshold: Fraction) -> list[int]:
    roots = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    sets = [shingle_set(text, width) for _, text in rows]
    roots = brute_force_roots(sets, threshold)
    ids_by_root = {root: [] for root in roots}
    for (doc_id, _), root in zip(rows, roots, strict=True):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_root[root], default=None), roots.count(root))
        for (doc_id, _), shingles, root in zip(rows, sets, roots, strict=True)
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    edit_chain = [base[::-1]]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    threshold_text = " ".join(f"t{i}" for i in range(23))
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)),
        *(f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(60)),
        *edit_chain,
        *(
            threshold_text,
            threshold_text.rpartition(" t20")[0],
            threshold_text.rpartition(" t16")[0],
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 300),
            f"{long_text[: len(long_text) // 2]} {random_text(rng, 30_000)}",
        ),
        *(
            "One two",
            "one\tTWO\n",
            "one two three",
            "É",
            "é",
            "a a a a a a",
            "a a a a a",
        ),
        *(None, None, "", "", " \n"),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    duplicate_row = (900, random_text(rng, 9))
    null_id_row = (None, random_text(rng, 9))
    rows += [
        rows[0],
        duplicate_row,
        duplicate_row,
        (900, random_text(rng, 9)),
        (900, ""),
    ]
    return [*rows, (None, base), null_id_row, null_id_row]


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows()
    actual = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(4, 0.85)
    )
    assert sorted_rows(actual) == sorted_rows(
        brute_force_groups(rows, 4, Fraction(85, 100))
    )


def test_links_match_brute_force_on_edge_cases(spark):
    rows = [
        (doc_id, frozenset(shingle_set(text, 4)))
        for doc_id, text in make_edge_case_rows()
    ]
    doc_counts = Counter(shingles for _, shingles in rows if shingles)
    min_ids = {
        shingles: min(
            (n for n, other in rows if other == shingles and n is not None),
            default=None,
        )
        for shingles in doc_counts
    }
    pairs = []
    n_links = {shingles: count - 1 for shingles, count in doc_counts.items()}
    for a, b in itertools.combinations(doc_counts, 2):
        overlap = len(a & b)
        jaccard = Fraction(overlap, len(a) + len(b) - overlap)
        if jaccard >= Fraction(85, 100):
            pairs.append(
                (
                    *sorted((min_ids[a], min_ids[b]), key=lambda n: (n is None, n)),
                    float(jaccard),
                )
            )
            n_links[a] += doc_counts[b]
            n_links[b] += doc_counts[a]
    members = [
        (n, len(shingles), min_ids.get(shingles, n), n_links.get(shingles, 0))
        for n, shingles in rows
    ]
    actual = find_near_duplicate_links(
        documents(spark, make_edge_case_rows()), SimilarityConfig(4, 0.85)
    )
    assert len(pairs) > 500 and 0.85 in {jaccard for *_, jaccard in pairs}
    assert sorted_rows(actual.pairs) == sorted_rows(pairs)
    assert sorted_rows(actual.members) == sorted_rows(members)


def test_jaccard_components_match_brute_force_on_sample_data(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_groups(rows, 4, Fraction(85, 100))
    assert sorted_rows(jaccard_components(spark, medium_dir)) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_without_broadcasts(
    spark, without_broadcasts
):
    rows = make_edge_case_rows()
    roots = brute_force_roots(
        [shingle_set(text, 5) for _, text in rows], Fraction(4, 5)
    )
    groups = (
        itertools.compress(rows, [row_root == root for row_root in roots])
        for root in set(roots)
    )
    expected = [min(group, key=lambda row: (row[0] is None, row)) for group in groups]
    input_df = documents(spark, rows)
    deduplicated_df = remove_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_empty_input_returns_no_links(spark):
    assert all(df.isEmpty() for df in find_near_duplicate_links(documents(spark, [])))


def materialize_sets(spark, sets: list[set]):
    rows = [
        (set_id, len(elements), list(elements)) for set_id, elements in enumerate(sets)
    ]
    return store(
        spark.createDataFrame(rows, "set_id long, size long, elements array<long>")
    ).rows


@pytest.mark.parametrize(
    ("threshold", "boundary", "crowd"),
    [
        (Fraction(1, 2), 1000, 1000),
        (Fraction(7, 10), 12, 3),
        (Fraction(7, 10), 0, 1000),
    ],
)
def test_similarity_join_is_exact_for_any_size_boundary(
    spark, threshold, boundary, crowd
):
    rng, sets = random.Random(boundary), []
    for _ in range(200):
        base = rng.sample(range(900), rng.choice([1, 2, 3, 8, 12, 13, 30]))
        for _ in range(3):
            subset = rng.sample(base, len(base) - rng.randrange(len(base) // 4 + 1))
            sets.append(
                {*subset, *rng.sample(range(900), rng.randrange(len(base) // 4 + 2))}
            )
    sets_df = materialize_sets(spark, sets)
    actual = set_join.find_similar_set_components(
        sets_df, threshold, boundary, crowd, tile=2
    )
    roots = enumerate(brute_force_roots(sets, threshold))
    expected = [(set_id, root) for set_id, root in roots if set_id != root]
    assert 100 < len(expected) < 450
    assert sorted_rows(actual.rows.select("set_id", "component")) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("size", "n_replaced", "linked"), [(1500, 4, [(0, 1499)]), (500, 20, [])]
)
def test_large_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, size, n_replaced, linked
):
    """Few replacements give one component; with more, sets overlap but stay below the threshold."""
    original_verify = set_join._verified
    comparison_counts = Counter()

    def count_and_verify(pairs, *args):
        comparison_counts["pairs"] += pairs.distinct().count()
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    rng = random.Random(2)
    replacements = (
        [rng.getrandbits(63) for _ in range(n_replaced)] for _ in range(size)
    )
    sets = [
        {*rng.sample(range(200), 200 - n_replaced), *elements}
        for elements in replacements
    ]
    actual = set_join.find_similar_set_components(
        materialize_sets(spark, sets), Fraction(4, 5)
    )
    assert sorted_rows(actual.rows.groupBy("component").count()) == linked
    assert comparison_counts["pairs"] < 20 * len(sets)


def test_size_boundary_covers_sizes_where_posting_lists_cost_more_than_subsets(spark):
    entries = [(1, 10, 500)] * 3 + [(2, 40, 500)] * 8 + [(3, 5000, 3)] * 800
    postings_df = spark.createDataFrame(entries, "set_id long, size long, n_met long")
    assert set_join.choose_size_boundary(postings_df) == 40
    assert (
        set_join.choose_size_boundary(postings_df.withColumn("n_met", F.lit(2))) == 10
    )
    assert set_join.choose_size_boundary(postings_df.withColumn("n_met", F.lit(1))) == 0
