"""Compare SimHash groups with a brute-force all-pairs reference."""

import re
from random import Random

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs, simhash
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[pos : pos + 4] for pos in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_groups(rows):
    fingerprints = np.array(
        [compute_reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.arange(len(rows))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(rows)).min(axis=1), labels
    ):
        labels = new_labels
    min_doc_ids = {}
    for doc_id, label in in_order(
        [(row[0], label) for row, label in zip(rows, labels)]
    ):
        min_doc_ids.setdefault(label, doc_id)
    return in_order(
        [
            (row[0], int(fp), min_doc_ids[label])
            for row, fp, label in zip(rows, fingerprints, labels)
        ]
    )


def generate_near_duplicates(seed, count, first_id):
    rng = Random(seed)
    words = prose(seed, 250).split()
    for i in range(count):
        edited = list(words)
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(len(words))] = f"edit{rng.random()}"
        yield first_id + i, " ".join(edited)


def run_spark_simhash(docs):
    result = collect_sorted_rows(
        simhash.find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    return in_order(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in result]
    )


@given(st.text(st.sampled_from("aAÄ \n\x0b\xa0\x1c😀")))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**5, 10**7, 10**11])
)
def test_block_masks_cover_hamming_distance_up_to_four(bits, count):
    assert any(
        mask & sum(1 << bit for bit in bits) == 0
        for mask in simhash.build_block_masks(count, 4)
    )


def test_mask_width_scales_with_corpus_size():
    assert (
        min((mask % 2**64).bit_count() for mask in simhash.build_block_masks(10**10, 4))
        >= 35
    )


def test_edge_cases_and_skewed_buckets_match_brute_force(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(simhash, "_TILE_SIZE", 20)
    rows = [
        *make_edge_case_rows(),
        *generate_near_duplicates(1, 700, 0),
        *generate_near_duplicates(2, 60, 1000),
    ]
    rows += [(2000 + i, prose(3, 30)) for i in range(400)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint group key node component_id"
    )
    assert run_spark_simhash(docs) == brute_force_simhash_groups(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (4, text_a),
        (None, text_a),
        (4, text_b),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(None, text_c), (8, None), (7, "")]), "key group"
    )
    expected = [(4, text_a), (4, text_b), (7, ""), (None, text_c)]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == in_order(
        [(*row, "mine", "mine") for row in expected]
    )


def test_empty_input(spark):
    assert run_spark_simhash(documents(spark, [])) == []


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    expected = brute_force_simhash_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
    assert collect_sorted_rows(jobs.simhash_near_dedup(spark, sample_dir)) == expected
