"""Tests for SimHash fingerprinting and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pytest

from samefolk.llm import jobs, simhash
from samefolk.llm.segments import segments_for
from samefolk.operators.frames import create_literal_df
from tests.llm.support import (
    ROWS_WITH_IDS,
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_clusters,
    reference_simhash,
)
from tests.support import read_records, collect_sorted_rows


def create_fingerprints_df(spark, fingerprints):
    signed_fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]
    return create_literal_df(
        spark, enumerate(signed_fingerprints), "doc_id BIGINT, fingerprint BIGINT"
    )


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "a b\vc",
        "a b c d",
        "A B C D E",
        "É\x1cx\N{NO-BREAK SPACE}y a a a a a",
    ],
)
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_job_matches_brute_force_clustering(spark, tiny_data):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_records(tiny_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_clusters(fingerprints).items()
    ]
    assert collect_sorted_rows(jobs.find_near_duplicates(spark, tiny_data)) == sorted(
        expected
    )


def test_edge_case_rows_match_brute_force_clustering(spark):
    clusters = reference_clusters(
        {doc_id: reference_simhash(text) for doc_id, text in ROWS_WITH_IDS}
    )
    result_df = simhash.near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).select("doc_id", "component_id")
    assert collect_sorted_rows(result_df) == sorted(
        (doc_id, clusters[doc_id]) for doc_id, _ in ROWS_WITH_IDS
    )


@pytest.mark.parametrize("corpus_size", [0, 10**11, 10**13])
@pytest.mark.parametrize("max_distance", range(5))
def test_every_pair_at_max_distance_matches_on_some_segment(max_distance, corpus_size):
    bit_masks = [1 << bit for bit in range(64)]
    unmatched_diffs = np.fromiter(
        map(sum, combinations(bit_masks, max_distance)), np.uint64
    ).view(np.int64)
    for mask, wildcards in segments_for(max_distance, corpus_size):
        unmatched_diffs = unmatched_diffs[
            ~np.isin(unmatched_diffs & mask, [0, *wildcards])
        ]
    assert not len(unmatched_diffs)


@pytest.mark.parametrize("max_distance", range(64))
def test_mismatch_on_all_segments_requires_exceeding_max_distance(max_distance):
    segments = segments_for(max_distance, 0)
    assert all(
        first.mask & second.mask == 0 for first, second in combinations(segments, 2)
    )
    assert (
        sum(2 if segment.wildcards else 1 for segment in segments) == max_distance + 1
    )


@pytest.mark.parametrize("corpus_size", [10**7, 10**9, 10**10, 10**11])
def test_expected_collisions_per_fingerprint_stay_bounded_as_corpus_grows(corpus_size):
    assert (
        sum(segment.chance for segment in segments_for(4, corpus_size)) * corpus_size
        < 20_000
    )


@pytest.mark.parametrize(
    ("max_distance", "sized_for", "broadcasts"),
    [(4, 0, False), (4, 10**11, True), (1, 0, True)],
)
def test_finds_all_near_duplicates_regardless_of_differing_bit_positions(
    spark, monkeypatch, request, max_distance, sized_for, broadcasts
):
    monkeypatch.setattr(simhash, "STRIP_LENGTH", 8)
    monkeypatch.setattr(
        simhash, "segments_for", lambda distance, _: segments_for(distance, sized_for)
    )
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(5)
    fingerprints = [
        flip_bits(2**64 - 1, rng.sample(range(40, 64), rng.randint(0, 7)))
        for _ in range(150)
    ]
    for _ in range(250):
        fingerprints.append(rng.getrandbits(64))
        fingerprints.append(
            flip_bits(
                fingerprints[-1],
                rng.sample(range(64), max_distance + rng.randint(0, 1)),
            )
        )
    result_df = simhash.group_fingerprints(
        create_fingerprints_df(spark, fingerprints), max_distance
    )
    assert dict(
        collect_sorted_rows(result_df.drop("fingerprint"))
    ) == reference_clusters(dict(enumerate(fingerprints)), max_distance)


def test_dense_cluster_does_not_produce_quadratic_edge_count(spark):
    fingerprints = [
        flip_bits(0x0123456789ABCDEF, bits) for bits in combinations(range(64), 2)
    ]
    assert (
        len(fingerprints) - 1
        <= simhash._find_spanning_links(
            create_fingerprints_df(spark, fingerprints), 4
        ).count()
        < 10 * len(fingerprints)
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).isEmpty()
