import random
import zlib
from itertools import accumulate, groupby, permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tickloom.llm.genetic import Island, bin_count_lower_bound
from tickloom.llm.packing import (
    EvolutionConfig,
    _run_epoch,
    tokenize_into_pieces,
    pack,
    sequences,
)
from tickloom.llm.queries import packed_pieces, read_corpus


def make_triplet_sizes(num_bins: int) -> list[int]:
    """Return sizes that exactly fill `num_bins` bins of capacity 1000, three per bin. A hard case for greedy packing."""
    rng, sizes = random.Random(num_bins), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(251, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    return sizes


def validate_and_count_sequences(packed: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sorted_rows = sorted(packed, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_rows in groupby(sorted_rows, key=lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in sequence_rows))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len({row.sequence_id for row in packed})


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_genetic_operators_produce_valid_packings_that_respect_lower_bound(sizes, seed):
    sizes = np.array(sizes)
    island = Island(sizes, 20, [seed])
    population = island.founders(3)
    one_per_bin = np.arange(len(sizes))
    children = [
        island.crossover(one_per_bin, population[1]),
        island.crossover(*population[:2]),
        island.mutate(one_per_bin),
    ]
    for packing in [
        *population,
        *children,
        *island.evolve([one_per_bin, population[0]], 3, 10),
    ]:
        assert np.bincount(packing).all() and np.bincount(packing, sizes).max() <= 20
        assert packing.max() + 1 >= bin_count_lower_bound(sizes, 20) >= sizes.sum() / 20


def test_crossover_injects_whole_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 4, 3, 3, 7]), 10, [0])
    # Only the donor's [6, 4] bin is fuller than the receiver's. It displaces both 3s; best-fit puts one with the 7.
    child = island.crossover(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child[0] == child[1] and child[2] == child[4] and len(set(child)) == 3


def test_evolution_with_migration_improves_initial_population_and_is_deterministic(
    spark,
):
    pieces = spark.createDataFrame(
        [(size,) for size in make_triplet_sizes(600)], "length bigint"
    ).coalesce(1)
    baseline, evolved, rerun = (
        pack(
            pieces, 1000, EvolutionConfig(islands=3, epochs=epochs, children=children)
        ).collect()
        for epochs, children in [(1, 0), (3, 300), (3, 300)]
    )
    assert sort_rows(evolved) == sort_rows(rerun)
    assert (
        600
        <= validate_and_count_sequences(evolved, 1000)
        <= 602
        < validate_and_count_sequences(baseline, 1000)
    )


def test_crossover_alone_improves_initial_population(monkeypatch):
    monkeypatch.setattr(Island, "mutate", lambda _, packing: packing)
    island = Island(np.array(make_triplet_sizes(100)), 1000, [0])
    population = island.founders(8)
    assert (
        island.cost(island.evolve(population, 8, 300)[0])[0]
        < min(map(island.cost, population))[0]
    )


def test_elite_packing_migrates_to_next_island(spark):
    islands = [
        (0, island_id, [4, 4, 6, 6], [packing])
        for island_id, packing in enumerate([[0, 1, 2, 3], [0, 1, 0, 1]])
    ]
    populations = spark.createDataFrame(
        islands, "pool long, island int, sizes array<int>, packings array<array<int>>"
    )
    actual = (
        _run_epoch(populations, 0, 10, EvolutionConfig(islands=2, children=0))
        .filter("island = 0")
        .collect()
    )
    assert sorted(row.cost[0] for row in actual) == [2, 4]


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.lists(st.integers(4, 13), min_size=4, max_size=7))
def test_small_inputs_reach_brute_force_optimum(sizes):
    def count_next_fit_bins(ordered_sizes):
        num_bins, load = 1, 0
        for size in ordered_sizes:
            num_bins, load = (
                (num_bins, load + size) if load + size <= 20 else (num_bins + 1, size)
            )
        return num_bins

    island = Island(np.array(sizes), 20, [0])
    assert island.cost(island.evolve(island.founders(4), 4, 100)[0])[0] == min(
        map(count_next_fit_bins, permutations(sizes))
    )


def test_merges_leftovers_across_pools(spark):
    pieces = spark.range(60).selectExpr("10 AS length")
    assert (
        validate_and_count_sequences(
            pack(
                pieces, 100, EvolutionConfig(pool_size=12, islands=1, epochs=1)
            ).collect(),
            100,
        )
        == 6
    )


def test_corpus_packing_is_optimal_and_checksums_match_token_ids(
    spark, medium_data, plain_ids
):
    expected = []
    for doc_id, text in (
        read_corpus(spark, medium_data).select("doc_id", "text").collect()
    ):
        ids = np.array([*plain_ids(text), 0], "<u4")
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, piece, 2048 * piece, len(chunk), zlib.crc32(chunk))
            for piece, chunk in chunks
        ]
    actual = packed_pieces(spark, medium_data).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert validate_and_count_sequences(actual, 2048) == bin_count_lower_bound(
        np.array([row.length for row in actual]), 2048
    )


def test_sequences_contain_each_token_of_edge_case_rows_exactly_once(
    spark, tokenizer, plain_ids
):
    rows = make_edge_case_rows() + [(10 + i, prose(i, i)) for i in range(120)]
    packed = pack(
        tokenize_into_pieces(documents(spark, rows), tokenizer, 0, 256),
        256,
        EvolutionConfig(pool_size=50),
    ).cache()
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        chunks = (
            (start, ids[start : start + 256]) for start in range(0, len(ids), 256)
        )
        expected += [
            (doc_id, start // 256, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    actual = packed.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        validate_and_count_sequences(actual, 256)
        <= bin_count_lower_bound(np.array([row.length for row in actual]), 256) + 8
    )

    unpacked = [
        (
            segment.doc_id,
            segment.piece,
            sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)],
        )
        for sequence in sequences(packed).collect()
        for segment in sequence.segments
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, piece, ids) for doc_id, piece, *_, ids in expected
    )
    packed.unpersist()


def test_passes_through_invalid_lengths_and_conflicting_columns(spark):
    schema = "length int, size string, item string, row string, offset string"
    pieces = spark.createDataFrame(
        [(length, "a", "b", "c", "d") for length in (None, -1, 4, 6, 11)], schema
    )
    actual = pack(pieces.coalesce(1), 10, EvolutionConfig(epochs=1)).collect()
    assert sort_rows(row[:4] for row in actual) == [
        (length, "a", "b", "c") for length in (None, -1, 4, 6, 11)
    ]
    assert len({row.sequence_id for row in actual}) == 2


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        sequences(
            pack(tokenize_into_pieces(documents(spark, []), tokenizer, 0))
        ).collect()
        == []
    )
