"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from pulsegrid.llm import simhash
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


def fingerprint_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 4]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [min(components[node]) for node in nodes]


def within_hamming_distance(a, b, radius=4):
    return ((a ^ b) % 2**64).bit_count() <= radius


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark):
    base_words = generate_text(0, 400).split()
    edited = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]])
        for n in range(0, 400, 20)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\x0bb\r\nc",
        "a\xa0b c",
    ]
    texts = [
        *edited,
        *edge_cases,
        "x y " * 9,
        *(generate_text(seed % 15) for seed in range(20)),
    ]
    fingerprints = list(map(fingerprint_of, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in ids
        if within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    expected = reference_component_ids(ids, edges)
    assert len(set(expected[:20])) < len(set(fingerprints[:20]))

    groups = simhash.near_duplicate_groups(make_documents(spark, texts))
    assert collect_by_doc_id(groups, "fingerprint") == [
        f"{value:016x}" for value in fingerprints
    ]
    assert collect_by_doc_id(groups, "component_id") == expected
    deduplicated = simhash.drop_near_duplicates(make_documents(spark, texts))
    assert collect_by_doc_id(deduplicated, "doc_id") == sorted(set(expected))


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 4096), (4, 3), (4, 1), (0, 2), (7, 1)]
)
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng, fingerprints = random.Random(radius), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(120))):
        for _ in range(6):
            fingerprints.add(value - 2**64 * (value >> 63))
            bits_to_flip = rng.sample(range(64), radius + rng.randint(0, 1))
            value ^= sum(1 << bit for bit in bits_to_flip)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual = simhash.link_fingerprints(df, radius, tile_size).collect()
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if within_hamming_distance(a, b, radius)
    ]
    assert reference_component_ids(fingerprints, actual) == reference_component_ids(
        fingerprints, expected
    )


def test_dense_near_duplicate_cluster_does_not_emit_all_pairs(spark):
    cluster = [(1 << a | 1 << b,) for a in range(63) for b in range(a)]
    edges = simhash.link_fingerprints(
        spark.createDataFrame(cluster, "fingerprint long"), 4, 4096
    )
    assert len(cluster) - 1 <= edges.count() < 10 * len(cluster)


def test_skewed_bucket_tile_pairs_are_spread_across_partitions_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    # These fingerprints differ only in their high bits, and all have the same population count.
    fingerprints = [(bits << 51,) for bits in range(1 << 12) if bits.bit_count() == 6]
    pairs = simhash.tile_pairs(
        session.createDataFrame(fingerprints, "fingerprint long"), 4, tile_size=16
    )
    partition_counts = pairs.groupBy(spark_partition_id()).count().collect()
    sizes = [n_pairs for _, n_pairs in partition_counts]
    assert len(sizes) > 4 and max(sizes) < 0.4 * sum(sizes)
