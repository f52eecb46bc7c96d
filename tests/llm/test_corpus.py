"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import zlib
from collections import defaultdict

# The tests' matrices are small: more threads only wait for each other.  numpy reads this when first imported.
os.environ.setdefault("OMP_NUM_THREADS", "1")

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.llm import decontaminate, fingerprints, language, licenses, lines, packing, quality, simhash, tokens, warc
from kestrel.llm.components import connected_components
from kestrel.llm.pretokens import PretokenEncoder, read_vocabulary, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, hit long"
SHARED = "The same long footer stands here."
ROWS = [
    (1, f"alpha beta gamma delta\n{SHARED}\nend", "en"), (2, f"  {SHARED.upper()}\t\nother words follow it", "en"),
    (3, f"{SHARED}\n{SHARED}", "en"), (4, None, None), (5, "", "en"), (6, "word " * 5000, "en"), (6, "word " * 5000, "en"),
    (7, "one two three four five six seven eight nine ten eleven", "en"), (8, "... 12 !!", None), (9, "Äpfel <|endoftext|> 中文 don't", "de"),
    (None, "no id one two three four five six seven eight nine ten", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that no operator asks for, with names that some use inside.
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x", 1) for i, t, lang in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_stay_in_the_largest_document(docs, empty, spark):
    got = {(r["doc_id"], r["text"]): r for r in lines.drop_shared_lines(docs, spark).collect()}
    assert got[1, ROWS[0][1]]["kept"] == "alpha beta gamma delta\nend"
    assert got[2, ROWS[1][1]]["kept"] == "other words follow it"
    assert got[3, ROWS[2][1]]["n_dropped"] == 0
    assert (got[4, None]["n_lines"], got[4, None]["kept"]) == (1, "")
    assert lines.drop_shared_lines(empty, spark).count() == 0


def test_first_lines_are_marked_once_per_document(docs, spark):
    found = lines.line_occurrences(docs.where("doc_id <= 3")).where("first").groupBy("key").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    assert [1, 2, 3] in [r["ids"] for r in found.collect()]


def test_line_removal_equals_brute_force(spark):
    """A line in every document, and rarer ones on both sides of the limit, over all slices."""
    rng = np.random.default_rng(5)
    pool = [f"line number {k} of the shared pool" for k in range(60)] + ["short", ""]
    texts = {i: "\n".join(["This line stands in every document.", *(pool[k] for k in rng.integers(0, 62, 4)), f"a line that only {i} has"]) for i in range(150)}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line].add(i)
    goes = lambda i, line: len(line) >= 20 and len(holders[line]) >= 3 and max(holders[line]) != i
    want = {i: "\n".join(line for line in text.split("\n") if not goes(i, line)) for i, text in texts.items()}
    found = lines.drop_shared_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark)
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == want


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    words = [f"w{k}" for k in range(300)]
    texts = {}
    for i in range(0, 120, 3):  # a text, a copy with its last word changed, and an unrelated one
        base = [words[k] for k in rng.integers(0, 300, 150)]
        texts |= {i: " ".join(base), i + 1: " ".join([*base[:-1], "Changed"]), i + 2: " ".join(words[k] for k in rng.integers(0, 300, 20))}
    prints = {}
    for i, text in texts.items():
        parts = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(parts[k:k + 3]), 42) for k in range(len(parts) - 2)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:  # spread the smallest id until nothing changes
        after = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        if after == group:
            break
        group = after
    found = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark).collect()
    assert {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], group[i]) for i in texts}
    assert any(group[i + 1] == i for i in range(0, 120, 3))


def test_bit_sliced_distances_equal_popcounts():
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    values = [base ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in (0, 1, 3, 4, 5, 9, 30, 64)]
    for radius in (0, 1, 3, 7):
        mask = simhash.within_radius(base, simhash._planes(values), (1 << len(values)) - 1, radius)
        assert mask == sum(1 << i for i, v in enumerate(values) if (v ^ base).bit_count() <= radius)


def test_near_duplicates_chain_over_links(docs, empty, spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)  # so that buckets are cut into parts
    chain = [0, 0b111, 0b111111, 0b111111 | 1 << 60, 1 << 40 | 0xFFFF0000]
    nodes = spark.createDataFrame([(v,) for v in chain], "fp long")
    found = dict(tuple(r) for r in connected_components(simhash.near_links(nodes, spark), spark).collect())
    assert len({found[v] for v in chain[:4]}) == 1 and chain[4] not in found
    got = defaultdict(set)
    for r in simhash.near_duplicates(docs, spark).collect():
        got[r["doc_id"]].add((r["fp"], r["component_id"]))
    assert got[4] == got[5] == {(0, 4)} and len(got[6]) == 1
    assert simhash.near_duplicates(empty, spark).count() == 0


def test_benchmark_passages_are_exact(docs, empty, spark):
    benchmark = spark.createDataFrame([(10, "Two three, four five six seven eight nine ten eleven"), (2, "four; five"), (3, None), (4, "gamma nowhere")],
                                      "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, benchmark, spark).collect()}
    assert (got[7]["n_words"], got[7]["n_hit"], got[7]["items"]) == (11, 10, ["10", "2"])
    assert got[None]["items"] == ["2"] and got[None]["n_hit"] == 2
    assert got[1]["n_hit"] == got[4]["n_words"] == 0
    assert decontaminate.find_benchmark_text(empty, benchmark, spark).count() == 0
    assert decontaminate.find_benchmark_text(docs, benchmark.limit(0), spark).count() == len(ROWS)


def test_benchmark_items_without_an_id_are_found(docs, spark):
    benchmark = spark.createDataFrame([(None, "beta gamma delta")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, benchmark, spark).collect()}
    assert (got[1]["n_hit"], got[1]["items"], got[1]["near_items"]) == (3, [], [])


def test_packing_holds_every_token_once(docs, empty, spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    text_of = {i: t for i, t, _ in ROWS}
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in packing.packed_documents(docs, spark).collect():
        ids = np.array([*tokenizer.encode(text_of[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] and len(ids) == r["doc_tokens"]
        pieces[r["doc_id"], len(ids)].add((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in [*pieces.values(), *sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert all(at == sum(x for _, x in pieces[i, at]) for i, at in pieces)
    assert all(sum(x for _, x in parts) <= 2048 for parts in sequences.values())
    assert packing.packed_documents(empty, spark).count() == 0


def test_a_plan_meets_demand_with_little_padding():
    # Sizes up to a third of a sequence can fill it; near its whole length, no plan could.
    demand = np.concatenate([np.random.default_rng(3).integers(0, 60, 85), np.zeros(171, int)])
    plan, held = packing.plan_sequences(demand, 256), np.zeros(256, int)
    for pattern, times in plan:
        assert sum(k * n for k, n in pattern) <= 256
        for k, n in pattern:
            held[k - 1] += n * times
    assert (held == demand).all()
    assert sum(t for _, t in plan) <= 1.01 * (demand @ np.arange(1, 257)) / 256 + 1


def test_token_counts_are_the_librarys(docs, empty):
    vocabulary = read_vocabulary()
    plain = PretokenEncoder(vocabulary)
    want = sorted(((i, len((t or "").encode()), len(plain.encode(t or "")) // 4) for i, t, _ in ROWS), key=repr)
    assert ordered(tokens.count_tokens(docs, vocabulary)) == want
    assert tokens.count_tokens(empty, vocabulary).count() == 0


def test_license_phrases_and_expressions(spark, empty):
    rows = [(1, "All rights reserved. CC-BY cc by"), (2, "x SPDX-License-Identifier: MIT OR (GPL-2.0 AND BSD-3-Clause)\ny"), (3, None)]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (3, 0, 5, "cc-by,reserved")
    assert got[2]["labels"] == "bsd-3-clause,gpl-2.0,mit" and got[2]["expressions"][0]["permissive"]
    assert (got[3]["n_words"], got[3]["first_word"], got[3]["score"]) == (0, None, 0.0)
    assert licenses.evaluate("MIT AND GPL-3.0 OR Zlib") == (["MIT", "GPL-3.0", "Zlib"], True)
    assert licenses.evaluate("(MIT OR Zlib) AND GPL-3.0")[1] is False
    assert licenses.evaluate("MIT OR (") == (["MIT"], True) and licenses.evaluate("(MIT and ((or") == (["MIT"], True)
    assert licenses.evaluate("GPL-2.0 with Classpath-exception-2.0 */") == (["GPL-2.0 WITH Classpath-exception-2.0"], False)
    assert licenses.evaluate("tag at the top") is None and licenses.evaluate("((") is None
    rng = np.random.default_rng(2)
    for _ in range(5000):  # none of these raises an error
        licenses.evaluate(" ".join(rng.choice(["MIT", "Zlib", "or", "and", "with", "(", ")", "tag"], rng.integers(9))))
    assert licenses.scan_licenses(empty).count() == 0


def test_archives_give_back_their_pages(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://a b/", long), (4, "u", "short"), (5, "v", "short"), (6, "w", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {int(r["metadata"]["page-id"]): r for r in warc.captures(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    assert [got[i]["response"]["type"] for i in range(1, 7)] == ["revisit", "revisit", *["response"] * 4]
    assert bytes(got[3]["response"]["payload"]).decode() == long and got[1]["response"]["refers_to"] == got[3]["capture_id"]
    assert got[6]["response"]["payload_bytes"] == 0 and got[1]["response"]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()


def test_revisits_are_looked_up_in_the_response_they_name(spark):
    rows = [("a", 1, "response", "x", 9, None), ("b", 2, "revisit", "x", None, "a"), ("c", 3, "revisit", "x", None, "gone"), ("d", 4, "revisit", "y", None, "a")]
    found = spark.createDataFrame(rows, "capture_id string, page_id long, type string, payload_digest string, payload_bytes long, refers_to string")
    got = {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in warc.stored_payloads(found).collect()}
    assert got == {1: (9, None), 2: (9, 1), 3: (None, None), 4: (None, None)}


def test_fingerprints_estimate_weighted_overlap(docs, empty, spark):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert got[4]["fingerprint"] == got[5]["fingerprint"] and got[5]["near_next"] == 1.0
    text, following = ROWS[7][1], "word " * 5000
    half = len(text) // 2
    assert got[7]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert fingerprints.compare_with_edits(empty).count() == 0
    a, b = " ".join(f"w{i}" for i in range(900)), " ".join(f"w{i}" for i in range(300, 1200))
    sig = [r[0] for r in fingerprints.signatures(spark.createDataFrame([(0, a), (1, b)], "k int, text string"), ["k"]).orderBy("k").select("signature").collect()]
    assert abs(np.mean([x == y for x, y in zip(*sig, strict=True)]) - 0.5) < 0.25


def test_next_documents_follow_large_ids(spark):
    rows = [(2**60 + i, f"text {i} of four") for i in range(5)] + [(None, "x"), (3, "last")]
    got = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).where("not copy").collect()
    assert [(r["doc_id"], r["next_text"]) for r in sorted(got, key=lambda r: r["nth"])] == [
        *((2**60 + i, f"text {i - 1} of four" if i else "last") for i in reversed(range(5))), (3, "x"), (None, "text 4 of four")]


def test_numerals_are_no_letters():
    assert language.has_letter("12 é") and not language.has_letter("½ ² 34 _!")


def test_fingerprints_of_long_texts_without_common_words_differ(spark):
    texts = [(k, " ".join(f"{k}w{i}" for i in range(20_000))) for k in range(2)]
    a, b = [r["signature"] for r in fingerprints.signatures(spark.createDataFrame(texts, "k int, text string"), ["k"]).collect()]
    assert not any(x == y for x, y in zip(a, b, strict=True))


def test_held_out_languages_and_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [r for r in language.document_languages(spark, folder).collect() if r["held_out"]]
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in found]) > 0.97
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in quality.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([labels[r["doc_id"]] == r["predicted"] for r in scored]) > 0.95


def test_quality_scores_keep_the_class_shares_of_all_labels(spark):
    # Equal texts, nine in ten of them good: the score is that share, also when most labels are left out of the sample.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    model = quality.train(docs, docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality")), docs_per_class=300)
    assert abs(model.score(quality.NgramReader().read("the same words")) - 0.9) < 0.06


def test_language_words_are_spread_over_the_whole_text():
    assert language.spaced_pieces(" ".join(f"w{i}" for i in range(300)), 200)[-1] == b"w298"
    assert language.spaced_pieces("a" * 16 + "b" * 4, 200) == [b"a" * 16, b"b" * 4]


def test_texts_stay_when_no_language_was_learned(docs):
    kept = language.keep_identified(docs, language.train(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 6, 7, 9, None}


def test_recurrent_gradients_match_differences():
    model = language.ByteTagger(["a", "b"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    data, mask = language._byte_matrix([b"abc", b"ba"])
    target, at = np.array([0, 1]), {"f_in": (97, 1), "b_in": (98, 7), "f_gates": (0, 4), "b_state": (1, 2), "out": (2, 0)}
    _, grad = model.gradients(data, mask, target)
    for name, index in at.items():
        old, losses = model.weights[name][index], []
        for step in (1e-2, -1e-2):
            model.weights[name][index] = old + step
            losses.append(model.gradients(data, mask, target)[0])
        model.weights[name][index] = old
        assert grad[name][index] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=1e-4)


def test_pipeline_stages_on_odd_rows(docs, spark, data_root):
    # Names that the stages use for columns of their own.
    kept = docs.withColumns({name: F.lit(1) for name in ("first_id", "n_dropped", "dropped", "row", "row_hash", "component_id", "segment")})
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, os.path.join(data_root, "sf0.001"))
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert {1, 7, 9} <= ids and not ids & {4, 5, 8}
