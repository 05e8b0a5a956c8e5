import random
import re
from collections import Counter

from pyspark.sql.functions import xxhash64

from meterlake.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    mark_contaminated,
)
from meterlake.llm.window_simhash import (
    WINDOW_SIZES,
    compute_window_fingerprints,
    with_block_keys,
    with_neighbour_keys,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, generate_text
from tests.rows import make_df, collect_sorted_tuples

ITEM_SCHEMA = "item_id BIGINT, text STRING"
MAX_COMPILED_METHOD_BYTES = 8000


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_window_fingerprints_match_bitwise_majority_and_fit_codegen_limit(
    spark, capsys
):
    words = generate_text(70).split()
    bigrams_df = make_df(
        spark, "before STRING, word STRING", zip([None, *words], words)
    )
    unigram_hashes, bigram_hashes = zip(
        *bigrams_df.select(xxhash64("word"), xxhash64("before", "word")).collect()
    )
    texts_df = make_df(spark, "key INT, words ARRAY<STRING>", [(1, words), (2, [])])
    windows_df = compute_window_fingerprints(texts_df, WINDOW_SIZES)
    result = collect_sorted_tuples(windows_df, "size", "start", "fingerprint")
    assert len(result) == sum(71 - size for size in WINDOW_SIZES)
    for size, start, fingerprint in result:
        feature_hashes = [
            unigram_hashes[start],
            *bigram_hashes[start + 1 : start + size],
        ]
        majority_bits = [
            2 * sum(feature_hash >> bit & 1 for feature_hash in feature_hashes) > size
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == majority_bits
    windows_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES / 2


def test_fingerprints_within_hamming_radius_share_block_key(spark):
    rng = random.Random(0)
    schema = "pair INT, size INT, fingerprint BIGINT"
    originals = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 7)) for value in originals
    ]
    index_df, probes_df = (
        make_df(
            spark,
            schema,
            [(n, 13, value - 2**63) for n, value in enumerate(fingerprints)],
        )
        for fingerprints in (originals, perturbed)
    )
    matched_df = with_block_keys(probes_df).join(
        with_neighbour_keys(index_df, 7), ["pair", "block_key"]
    )
    assert matched_df.select("pair").distinct().count() == 500


def test_detects_items_at_any_offset_without_flagging_clean_texts(spark):
    shared_prefix = generate_text(30, seed=50)
    texts = {n: generate_text(n, seed=n) for n in (6, 14, 31, 59, 300)}
    texts |= {
        1: "Größe",
        3: "zyx wvu tsr",
        90: f"{shared_prefix} qa qb qc qd qe",
        91: shared_prefix + " qf" * 5,
    }
    texts |= {n: f"{shared_prefix} x{n} y{n} z{n} v{n} w{n}" for n in range(92, 99)}
    items = [
        *texts.items(),
        (14, texts[14]),
        (15, texts[14]),
        (None, None),
        (0, " ?! "),
    ]
    expected = {
        texts[6]: [(6, 0)],
        f"{generate_text(7)} {texts[14].upper().replace(' ', '!! ')}": [
            (15, 7),
            (14, 7),
        ],
        f"{generate_text(20_000)}\n{texts[59]}": [(59, 20_000)],
        f"{texts[31]} {texts[300]} {texts[31]}": [(300, 31), (31, 0)],
        "die GRÖSSE, zyx wvu tsr": [(3, 2), (1, 1)],
        **dict.fromkeys(
            [*EDGE_CASE_TEXTS, "zyx wvu", shared_prefix, texts[300][:800]], []
        ),
    }
    docs_df = documents(
        spark, [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    )
    marked_rows = collect(
        mark_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, items))
    )
    assert len(marked_rows) == 3 * len(expected)
    for row in marked_rows:
        actual = [(leak["item_id"], leak["first_word"]) for leak in row["leaks"]]
        assert actual == expected[row["text"]]
        assert row["contaminated"] == bool(row["leaks"])


def test_sharded_index_drops_edited_items_consistently_with_brute_force(spark):
    rng = random.Random(0)
    items = [generate_text(n, seed=n).split() for n in range(20, 60)]
    rows, contaminated_ids = [], set()
    for doc_id in range(400):
        item = rng.choice(items)
        edited = list(item)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 1
            )
        rows.append(
            (doc_id, " ".join(["before"] * rng.randrange(9) + edited + ["after"] * 9))
        )
        if len(shingles(edited) & shingles(item)) / len(shingles(item)) >= 0.8:
            contaminated_ids.add(doc_id)
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    decontaminated_df = drop_contaminated(
        documents(spark, rows),
        benchmark_df,
        DecontaminationSettings(max_index_rows=12_000),
    )
    contamination_counts = Counter(
        row["doc_id"] in contaminated_ids for row in collect(decontaminated_df)
    )
    assert contamination_counts[False] == len(rows) - len(contaminated_ids) > 30
    assert contamination_counts[True] <= 0.02 * len(contaminated_ids)


def test_prefiltering_documents_for_large_index_preserves_results(spark):
    item = generate_text(54, seed=1).split()
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, enumerate([" ".join(item), "Größe", "zyx wvu tsr"])
    )
    # Trimming the ends leaves 38 to 50 of the item's 50 shingles; the contamination threshold is 40.
    texts = [
        " ".join(item[left_trim : 54 - right_trim])
        for left_trim in range(13)
        for right_trim in range(13 - left_trim)
    ]
    docs_df = documents(
        spark, enumerate([*texts, "die GRÖSSE", "a zyx wvu tsr", *EDGE_CASE_TEXTS])
    )
    unsharded_result, sharded_result = (
        collect_sorted_tuples(
            mark_contaminated(docs_df, benchmark_df, settings), "doc_id", "leaks"
        )
        for settings in (
            DecontaminationSettings(),
            DecontaminationSettings(max_index_rows=400),
        )
    )
    assert sharded_result == unsharded_result
    assert sum(bool(leaks) for _, leaks in unsharded_result) == 66 + 2


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
