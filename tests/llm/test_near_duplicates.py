"""Test Jaccard join and line dedup against brute force, with tiles small enough to split groups."""

import random
import string
from collections import Counter
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeromart.llm import hashing, prefixes, queries, tiles
from aeromart.llm.jaccard_join import (
    LshForestConfig,
    jaccard_join,
    without_near_duplicates,
)
from aeromart.llm.line_dedup import LshBandingConfig, dedup_lines
from aeromart.llm.similarity import JaccardVerifier
from aeromart.llm.union_find import find_connected_sets
from aeromart.storage.scratch import Workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    preserves_extra_columns,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    get_data_folder,
    create_df,
    sort_rows,
    collect_sorted,
    find_connected_components,
)

SMALL_FOREST = LshForestConfig(crowd=4, texts_per_side=5)


def find_similar_pairs(sequences, length):
    shingle_sets = [
        {tuple(tokens[i : i + length]) for i in range(max(len(tokens) - length + 1, 1))}
        for tokens in sequences
    ]
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    ]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def joined(rows):
    rows = sort_by_id(rows)
    pairs = find_similar_pairs([(text or "").lower().split() for _, text in rows], 5)
    link_counts = Counter(sum(pairs, ()))
    components = find_connected_components(pairs)
    roots = [components.get(idx, idx) for idx in range(len(rows))]
    return sort_rows(
        (doc_id, rows[roots[idx]][0], roots.count(roots[idx]), link_counts[idx])
        for idx, (doc_id, _) in enumerate(rows)
    )


def families(num_words, edit_limit):
    """Generate shuffled groups of similar texts.

    Includes a cluster straddling the similarity threshold, a chain of successive edits, texts with
    shared boilerplate, and exact duplicates (ignoring case).
    """
    texts = [
        replace_random_words(generate_text(1, num_words), seed, seed % edit_limit)
        for seed in range(60)
    ]
    for seed in range(25):
        texts.append(
            replace_random_words(
                texts[-1] if seed else generate_text(2, num_words), 100 + seed, 1
            )
        )
    texts += [
        f"{generate_text(3, num_words // 2)} {generate_text(200 + seed, num_words // 4)}"
        for seed in range(30)
    ]
    texts += [
        generate_text(4, num_words),
        generate_text(4, num_words).title(),
        generate_text(5, num_words),
    ]
    return random.Random(1).sample(texts, len(texts))


ROWS = EDGE_CASE_ROWS + list(enumerate(families(120, 5), 100))
# One pair exactly at the threshold (4 of 5 shingles shared) and one just below it.
ROWS += [
    (20, generate_text(6, 8)),
    (21, generate_text(6, 9)),
    (22, generate_text(7, 7)),
    (23, generate_text(7, 8)),
]
# Increasingly long prefixes of one text: some are similar to an anchor, others only to each other.
ROWS += [(30 + n, generate_text(9, 100 + 2 * (n % 20))) for n in range(25)]


def test_prefix_depth_decreases_until_target_recall_is_reached():
    config = LshForestConfig()
    assert config.depths == [6, 5, 4]
    assert config.recall_at(4) >= config.recall > config.recall_at(5)
    assert config.recall_at(6) >= config.crowded_recall > config.recall_at(7)
    assert LshForestConfig(threshold=0.5, trees=64).depths == [3, 2]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(threshold=0.1)


def test_jaccard_join_finds_all_similar_pairs(large):
    assert collect_sorted(jaccard_join(documents(large, ROWS), SMALL_FOREST)) == joined(
        ROWS
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    num_texts, num_copies = 300, 2
    rows = [
        (f"{generate_text(8, 100)} number{n}",) for n in range(num_texts)
    ] * num_copies
    texts_df = create_df(spark, rows, "text string").withColumn(
        "key", F.xxhash64("text")
    )
    buckets_df = texts_df.select(F.lit(0).alias("bucket"), "key").distinct()
    shingled_count = spark.sparkContext.accumulator(0)

    def counting_shingler(batch):
        shingled_count.add(len(batch))
        return hashing.word_shingles(batch, 5)

    with Workspace(spark) as workspace:
        groups_df = JaccardVerifier(
            workspace, counting_shingler, 0.8, 10
        ).groups_with_links(texts_df, buckets_df)
        sizes_df = groups_df.groupBy("root", "links").count().drop("root")
        assert collect_sorted(sizes_df) == [((num_texts - 1) * num_copies, num_texts)]
    assert num_texts <= shingled_count.value < 2 * num_texts


def generate_templated_texts(count, chars_as_words):
    """Generate texts from one template with random suffixes; every tenth has a near-duplicate."""
    rng = random.Random(count)
    template = "Thank you for your order, which we will send out soon under the tracking number "
    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(count)
    ]
    texts = [template + suffix for suffix in suffixes] + [
        f"{template}{suffix}!" for suffix in suffixes[::10]
    ]
    return list(
        enumerate(
            " ".join(text.replace(" ", "_")) if chars_as_words else text
            for text in texts
        )
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of texts routed to tiles in each verification pass."""
    row_counts = []
    original_routes = JaccardVerifier._routes

    def counting_routes(verifier, assignments):
        row_counts.append(original_routes(verifier, assignments).count())
        return original_routes(verifier, assignments)

    monkeypatch.setattr(JaccardVerifier, "_routes", counting_routes)
    return row_counts


@pytest.mark.parametrize("by_words", [False, True], ids=["lines", "documents"])
def test_verification_scales_linearly_on_templated_texts(spark, tile_rows, by_words):
    rows_per_run = []
    for count in (4000, 8000):
        docs_df = documents(spark, generate_templated_texts(count, by_words))
        if by_words:
            link_counts_df = (
                jaccard_join(docs_df).groupBy("n_links", "class_size").count()
            )
            assert collect_sorted(link_counts_df) == [
                (0, 1, count * 9 // 10),
                (1, 2, count // 5),
            ]
        else:
            modified_df = (
                dedup_lines(docs_df).where(F.size("removed_lines") > 0).select("doc_id")
            )
            assert sorted(collect_sorted(modified_df)) == [
                (n,) for n in range(count, count * 11 // 10)
            ]
        rows_per_run.append(sum(tile_rows) - sum(rows_per_run))
    assert rows_per_run[0] < 3 * 4000 and rows_per_run[1] < 2.5 * rows_per_run[0]


def make_text_with_unique_suffix(text_id, num_suffix_words):
    """Return a fixed synthetic 79-word passage followed by words unique to this text."""
    return " ".join(
        [generate_text(8, 79), *[f"w{text_id}x{i}" for i in range(num_suffix_words)]]
    )


def test_counts_links_from_shared_core_when_cluster_has_no_central_text(
    spark, tile_rows
):
    count = 8000
    docs_df = documents(
        spark, [(n, make_text_with_unique_suffix(n, 7)) for n in range(count)]
    )
    link_counts_df = jaccard_join(docs_df).groupBy("class_id", "n_links").count()
    assert collect_sorted(link_counts_df) == [(0, count - 1, count)]
    assert sum(tile_rows) < 1.1 * count


def test_link_counts_are_exact_at_varying_distances_from_core(spark):
    texts = [
        replace_random_words(make_text_with_unique_suffix(n, n % 14), n, n % 5 // 3)
        for n in range(280)
    ]
    rows = list(enumerate(texts + texts[::9]))
    assert collect_sorted(
        jaccard_join(documents(spark, rows), LshForestConfig(texts_per_side=20))
    ) == joined(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_core_matches_are_similar_to_each_other_and_to_anchor(threshold):
    rng, num_matches = random.Random(3), 0
    for _ in range(200):
        max_edits, num_hosts = rng.choice([0, 2, 6, 15]), rng.randint(1, 7)
        edits = [rng.sample(range(60), rng.randint(0, max_edits)) for _ in range(30)]
        token_sets = [set(range(40)) ^ set(edit) for edit in edits]
        assignments = [(tile, key) for tile in (0, 1) for key in range(num_hosts)]
        assignments += [(key % 2, key) for key in range(num_hosts, 30)]
        rows = [
            {
                "tile": tile,
                "side": tiles.HOST if key < num_hosts else tiles.GUEST,
                "key": key,
            }
            | {"party": 0, "text": " ".join(map(str, token_sets[key]))}
            for tile, key in sorted(assignments)
        ]
        shingler = partial(hashing.word_shingles, length=1)
        batch = pa.RecordBatch.from_pylist(rows)
        result_batches = tiles.match_cores(iter([batch]), shingler, threshold)
        matched_keys = {
            key
            for result_batch in result_batches
            for key in result_batch["key"].to_pylist()
        }
        assert not matched_keys or 0 in matched_keys
        for a, b in combinations(matched_keys, 2):
            assert (
                len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
                >= threshold
            )
        num_matches += len(matched_keys)
    assert 1000 < num_matches < 5500


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_index_counts_each_link_exactly_once(spark, monkeypatch, threshold):
    monkeypatch.setattr(prefixes, "BLOCK_BYTES", 2000)
    rng = random.Random(2)
    words = [f"w{n}" for n in range(24)]
    weights = [0.8**n for n in range(24)]
    word_sets = {
        frozenset(rng.choices(words, weights, k=rng.randint(1, 40))) for _ in range(500)
    }
    words_by_text = {" ".join(word_set): word_set for word_set in word_sets}
    pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(words_by_text.items(), 2)
        if len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]

    texts_df = create_df(spark, zip(words_by_text), "text string").withColumn(
        "key", F.xxhash64("text")
    )
    with Workspace(spark) as workspace:
        verifier = JaccardVerifier(
            workspace, partial(hashing.word_shingles, length=1), threshold, 16, 4
        )
        groups_df = verifier.groups_with_links(
            texts_df, texts_df.select(F.lit(0).alias("bucket"), "key")
        )
        link_counts = dict(
            collect_sorted(groups_df.join(texts_df, "key").select("text", "links"))
        )
    assert link_counts == Counter(text for pair in pairs for text in pair)


def test_similar_documents_query_matches_brute_force(spark, sample):
    expected = joined(read_sample_rows(sample, "documents", "doc_id", "text"))
    assert collect_sorted(queries.similar_documents(spark, sample)) == expected


def test_keeps_one_document_per_cluster(spark):
    deduplicated_df = without_near_duplicates(documents(spark, ROWS), SMALL_FOREST)
    rows = sort_by_id(ROWS)
    components = find_connected_components(
        find_similar_pairs([(text or "").lower().split() for _, text in rows], 5)
    )
    expected = [row for idx, row in enumerate(rows) if components.get(idx, idx) == idx]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert preserves_extra_columns(deduplicated_df)


def compute_expected_deduplication(rows):
    distinct_rows = sort_by_id(dict.fromkeys(rows))
    doc_lines = [(text or "").split("\n") for _, text in distinct_rows]
    positions = [
        (doc_idx, n)
        for doc_idx, lines in enumerate(doc_lines)
        for n, line in enumerate(lines)
        if line.strip()
    ]
    components = find_connected_components(
        find_similar_pairs(
            [doc_lines[doc_idx][n].lower() for doc_idx, n in positions], 8
        )
    )
    removed = {
        position
        for idx, position in enumerate(positions)
        if components.get(idx, idx) != idx
    }
    for row in rows:
        doc_idx = distinct_rows.index(row)
        retained_lines = [
            line
            for n, line in enumerate(doc_lines[doc_idx])
            if (doc_idx, n) not in removed
        ]
        yield row[0], row[1] and "\n".join(retained_lines), sorted(
            n for other_idx, n in removed if other_idx == doc_idx
        )


def test_keeps_first_occurrence_of_similar_lines(spark):
    lines = families(30, 4) + ["", " ", "ok", "ok", "OK", "no"]
    rows = EDGE_CASE_ROWS + [(100 + n, "\n".join(lines[n::40])) for n in range(40)]
    rows += [(200, lines[0]), (None, lines[1])]
    result_df = dedup_lines(
        documents(spark, rows), LshBandingConfig(crowd=4, texts_per_side=5)
    )
    assert collect_sorted(
        result_df.select("doc_id", "text", "removed_lines")
    ) == sort_rows(compute_expected_deduplication(rows))
    assert preserves_extra_columns(result_df, replaced=("removed_lines",))


def test_share_metrics_distinguish_copies_quotations_and_internal_repeats(spark):
    a, b, c, d, e = (generate_text(seed, 10) for seed in range(5))
    doc_lines = [
        [a, b, c, d],
        [a, b, c, e],
        [a],
        [generate_text(5, 10)] * 2,
        [d, e],
        [""],
    ]
    rows = [
        *enumerate(map("\n".join, doc_lines)),
        (1, "\n".join(doc_lines[1])),
        (6, None),
    ]
    result_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "removed_share", "copied_share"
    )
    assert collect_sorted(result_df) == [
        (0, 0, 0),
        *[(1, 0.75, 0.75)] * 2,
        (2, 1, 0.25),
        (3, 0.5, 0),
        (4, 1, 0.25),
        (5, 0, 0),
        (6, 0, 0),
    ]


def test_fuzzy_line_dedup_query_matches_brute_force(spark):
    data_dir = str(get_data_folder("sf0.001"))
    expected = compute_expected_deduplication(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    result_df = queries.fuzzy_line_dedup(spark, data_dir)
    assert collect_sorted(
        result_df.select("doc_id", "text", "removed_lines")
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    for operator in (jaccard_join, without_near_duplicates, dedup_lines):
        assert operator(documents(spark, [])).isEmpty()


def test_merges_connected_components_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(1000, 1150)]
        + [(-7, -8)]
    )
    with Workspace(spark) as workspace:
        components_df = find_connected_sets(
            create_df(spark, edges, "key long, root long"), workspace, 60
        )
        roots = dict(collect_sorted(components_df))
    assert find_connected_components(roots.items()) == find_connected_components(edges)
    assert len(set(roots.values())) == 3
