import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    reference_connected_components,
    split_words,
)
from tickloom.llm.components import connected_components
from tickloom.llm.hamming import MultiIndex
from tickloom.llm.minhash import compute_minhashes, compute_shingle_sets
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.overlap import may_link


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_near_duplicate_rows():
    """Build pairs on both sides of the threshold, a transitive chain, many copies, and a partly connected cluster."""
    rng = random.Random(1)
    base_words = split_words(prose(9, 150))
    texts = [
        make_numbered_text(0, 79),
        make_numbered_text(0, 104),
        make_numbered_text(200, 278),
        make_numbered_text(200, 304),
        "a B",
        "A\nb",
        "É",
        "é",
    ]
    texts += [
        make_numbered_text(1000 + 10 * step, 1104 + 10 * step) for step in range(12)
    ]
    texts += (
        [prose(8)] * 30
        + [f"{prose(8)} {i}" for i in range(30)]
        + [f"{prose(5, 40_000)} more"]
    )
    for _ in range(70):
        edit_positions = rng.sample(range(150), rng.randint(2, 6))
        texts.append(
            " ".join(
                f"e{rng.random()}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def make_shared_passage_rows():
    """Build two large groups of texts, each sharing a passage. A few have little enough unique text to be near-duplicates."""
    texts = [
        f"{make_numbered_text(2000, 2100)} {make_numbered_text(10_000 + 100 * n, 10_060 + 100 * n)}"
        for n in range(700)
    ]
    unique_word_counts = enumerate([26] * 200 + [2, 5, 9, 14, 20] + [40] * 200, 1000)
    texts += [
        f"{make_numbered_text(3000, 3100)} {make_numbered_text(100 * n, 100 * n + count)}"
        for n, count in unique_word_counts
    ]
    return list(enumerate(texts + [f"{text} more" for text in texts[::50]], 1000))


def brute_force_near_duplicates(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    labels = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return [
        (
            doc_id,
            len(shingles),
            labels[doc_id],
            labels[doc_id] == doc_id and rows.index(row) == i,
        )
        for i, (row, (doc_id, shingles)) in enumerate(zip(rows, shingle_sets))
    ]


@pytest.mark.parametrize("block_size", [1024, 12], ids=["whole groups", "split groups"])
def test_components_match_brute_force(spark, block_size):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    actual = (
        find_near_duplicates(documents(spark, rows), block_size=block_size)
        .drop("row_key")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows))


def test_shared_passage_groups_are_pruned_in_both_stages_without_losing_edges(
    spark, monkeypatch
):
    pass_rates = []

    def may_link_spy(members, sets, percent):
        candidates = may_link(members, sets, percent)
        pass_rates.append(candidates.count() / members.count())
        return candidates

    monkeypatch.setattr("tickloom.llm.near_dedup.may_link", may_link_spy)
    rows = make_shared_passage_rows()
    actual = (
        find_near_duplicates(documents(spark, rows), block_size=12)
        .drop("row_key")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows))
    assert len(pass_rates) == 2 and max(pass_rates) < 0.7


def test_texts_with_only_shared_passages_match_brute_force(spark):
    rng = random.Random(3)
    passages = [make_numbered_text(100 * n, 100 * n + 30) for n in range(14)]
    samples = [rng.sample(passages, 9) for _ in range(120)]
    samples += [[*sample[:-1], rng.choice(passages)] for sample in samples[::6]]
    rows = list(enumerate(map(" ".join, samples)))
    expected = brute_force_near_duplicates(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) <= 120
    actual = (
        find_near_duplicates(documents(spark, rows), block_size=24)
        .drop("row_key")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_overlap_filter_keeps_exactly_the_members_at_or_above_threshold(spark):
    # (group, label, shingles from the group's shared passage, shingles specific to the label)
    specs = [
        (1, 1, 75, 10),
        (1, 2, 75, 15),
        (1, 3, 75, 16),
        (1, 4, 75, 40),
        (1, 4, 75, 41),
        (2, 5, 75, 13),
    ]
    specs += [(2, 6, 75, 13), (2, 7, 0, 1)]
    rows = [
        (
            group,
            node,
            label,
            n_shared + n_unique,
            [*range(-group, -10 * n_shared, -10), *range(label, 10 * n_unique, 10)],
        )
        for node, (group, label, n_shared, n_unique) in enumerate(specs)
    ]
    sets_df = spark.createDataFrame(
        rows,
        "group bigint, node bigint, label bigint, size bigint, payload array<bigint>",
    )
    candidates = may_link(sets_df.select("group", "node", "label"), sets_df, 75)
    assert sort_rows(candidates.collect()) == [(1, 0, 1), (1, 1, 2)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_similarity_without_bias_or_excess_variance():
    texts = [
        make_numbered_text(1000 * pair, 1000 * pair + size)
        for pair in range(400)
        for size in (79, 104)
    ]
    minhashes = (
        compute_minhashes(*compute_shingle_sets(pa.array(texts), 5), 120) & 0xFFF
    )
    distances = (minhashes[::2] != minhashes[1::2]).sum(axis=1)
    # Distances should be binomial: 120 trials, each with mismatch probability 0.25.
    assert distances.mean() == pytest.approx(
        30, abs=0.8
    ) and distances.std() == pytest.approx(4.74, abs=0.6)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 9, 2, 7), MultiIndex(6, 40, 0, 1)], ids=str
)
def test_signatures_with_evenly_spread_errors_share_a_key_only_within_radius(
    spark, index
):
    original = np.random.default_rng(0).integers(
        1 << index.bits, size=(index.chunks, index.chunk_symbols)
    )
    outside = original.copy()
    outside[:, -1 - index.chunk_errors :] ^= (
        1 << np.arange(index.chunks)[:, None] % index.bits
    )
    inside = outside.copy()
    inside[2, -1] = original[2, -1]
    signatures = index.pack(np.array([original, inside, outside])).tolist()
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "node bigint, signature array<bigint>"
    )
    keys = index.keys(signatures_df).collect()
    original_keys, inside_keys, outside_keys = (
        {row.group for row in keys if row.node == node} for node in range(3)
    )
    assert original_keys & inside_keys and not original_keys & outside_keys
    assert index.matcher(pa.array(signatures))(0, np.array([1, 2])).tolist() == [
        True,
        False,
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(999, 100 + i) for i in range(300)]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)]
    actual = connected_components(
        spark.createDataFrame(edges + [(None, 5)], "a bigint, b bigint").coalesce(2)
    )
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = reference_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert sort_rows(actual.collect()) == sorted(expected.items())


def test_unrelated_short_texts_get_different_signatures():
    index = MultiIndex()
    texts = pa.array(
        [make_numbered_text(start, start + 3) for start in range(0, 150_000, 3)]
    )
    signatures = index.pack(
        compute_minhashes(*compute_shingle_sets(texts, 5), index.symbols)
    )
    assert len(np.unique(signatures[:, 0])) > 0.999 * len(texts)
