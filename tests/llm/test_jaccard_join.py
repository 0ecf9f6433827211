from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support.compare import assert_rows_equal, collect_rows
from wakeline.llm import queries, tiles
from wakeline.llm.chosen_path import ChosenPathSearch
from wakeline.llm.jaccard_join import drop_near_copies, find_near_copies
from wakeline.llm.shingles import shingle_set, minhash_signature
from wakeline.operators import skew


def brute_force_jaccard_join(texts, threshold=0.8, shingle_width=5):
    texts = sorted(texts, key=lambda row: (row[0] is None, row[0] or 0))
    sizes, inverted_index = [], defaultdict(list)
    for i, (_, text) in enumerate(texts):
        words = text.lower().encode().split()
        shingles = {
            tuple(words[start : start + shingle_width])
            for start in range(max(len(words) - shingle_width + 1, 1))
        } - {()}
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (sizes[a] + sizes[b] - overlap) >= threshold
    ]
    component_ids = list(range(len(texts)))
    degrees = Counter(i for edge in edges for i in edge)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        {
            "doc_id": doc_id,
            "class_id": texts[component_ids[i]][0],
            "n_links": degrees[i],
            "kept": component_ids[i] == i,
        }
        for i, (doc_id, _) in enumerate(texts)
    ]


def test_near_dedup_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.near_copies(spark, corpus.path), brute_force_jaccard_join(corpus.texts)
    )


def test_finds_all_pairs_in_large_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 16)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *[original] * 100,
        *(apply_random_edits(original, seed, 1 + seed % 5) for seed in range(150)),
        *(
            f"{passage} {generate_text(seed, 5 + seed % 60)}"
            for seed in range(100, 250)
        ),
        # Adjacent texts in this chain share 40 of 50 shingles, exactly the Jaccard threshold.
        *(" ".join(words[start : start + 49]) for start in range(0, 300, 5)),
    ]
    result_df = find_near_copies(
        documents(spark, texts),
        ChosenPathSearch(max_depth=3, leaf_rows=8, task_rows=90),
    )
    assert_rows_equal(
        result_df.drop("doc_key"), brute_force_jaccard_join(enumerate(texts))
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 50)
    verified_counts = []
    original_verify = tiles._verify_tiles
    monkeypatch.setattr(
        tiles,
        "_verify_tiles",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    # Some background texts share a prefix with the cluster, so they hash to some of the same buckets.
    background_texts = {
        seed: f"{generate_text(1, 25 * (seed % 10 == 0))} {generate_text(seed, 50)}"
        for seed in range(2, 6002)
    }
    texts = [
        text if seed % 3 else apply_random_edits(generate_text(1, 300), seed, 2)
        for seed, text in background_texts.items()
    ]
    result_df = find_near_copies(
        documents(spark, texts), ChosenPathSearch(task_rows=500)
    ).where("n_links > 0")
    assert [
        tuple(row) for row in result_df.groupBy("class_id", "n_links").count().collect()
    ] == [(1, 1999, 2000)]
    assert verified_counts[0] < 100


def test_custom_shingle_width_and_threshold(spark):
    texts = [
        apply_random_edits(generate_text(seed // 4, 60), seed, 2 * (seed % 4))
        for seed in range(120)
    ]
    result_df = find_near_copies(
        documents(spark, texts), ChosenPathSearch(threshold=0.6), width=3
    )
    assert_rows_equal(
        result_df.drop("doc_key"), brute_force_jaccard_join(enumerate(texts), 0.6, 3)
    )


def test_dedup_keeps_one_complete_row_per_cluster(spark, odd):
    rows = collect_rows(drop_near_copies(odd.read(spark)))
    assert all(row in odd.documents for row in rows)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        r["doc_id"] for r in brute_force_jaccard_join(odd.texts) if r["kept"]
    )


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.999])
def test_search_reaches_target_recall_at_threshold_and_max_depth(recall):
    search = ChosenPathSearch(recall=recall)

    def collides_at_max_depth(path, sketches, depth):
        shared_paths = (int(a) for a, b in search.split(path, sketches) if a == b)
        return depth == search.max_depth or any(
            collides_at_max_depth(path, sketches, depth + 1) for path in shared_paths
        )

    def is_pair_found(seed):
        words = [f"{seed}w{i}" for i in range(54)]
        pair = [
            search.enter(minhash_signature(shingle_set(" ".join(part), 5)))
            for part in (words[:49], words[5:])
        ]
        sketches = np.array([np.frombuffer(sketch, np.uint16) for sketch, _ in pair])
        return any(
            collides_at_max_depth(int(path), sketches, 1)
            for path in np.intersect1d(pair[0][1], pair[1][1])
        )

    n_pairs = 1000
    assert (
        sum(map(is_pair_found, range(n_pairs))) / n_pairs
        >= recall - 3 * (recall * (1 - recall) / n_pairs) ** 0.5
    )
