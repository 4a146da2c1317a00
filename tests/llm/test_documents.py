"""Jobs over documents, on small tables with null, empty, long and repeated rows."""

from __future__ import annotations

import os
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dealflow.llm import kneser_ney, lattice, likelihood, mixing, packing, simhash, simple8b, token_files, toxicity
from dealflow.llm.tables import shared_path, stored_lean
from dealflow.llm.text import UnitEncoder
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = "the river ran over old stones while birds sang in tall trees near our quiet house by every road".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    long = sentence(99, 5000)
    texts = [sentence(k, 40 + k) + "." for k in range(30)] + [None, "", "  \n ", long, long, long + " extra", "one", "É è x  y\n\n"]
    return [(k, t, "en" if k % 3 else None, ["a", "b", None][k % 3], 0, "x") for k, t in enumerate(texts)] + [(0, texts[0], None, "a", 0, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_units_give_the_ids_of_whole_texts(rows, name, spaced):
    texts = [x[1] for x in rows] + ["a  b", " a b ", "a \n b\n\nc", "it's I'll é ü\r\n z", "end.X!?y", "Éa. H̱b", "<|endoftext|> x"]
    encoder = UnitEncoder(vocabulary(name), spaced)
    ids, bounds = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("name", "spaced"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_gives_the_tokenizers_ids_for_every_letter(name, spaced):
    letters = [chr(x) for x in range(0x110000) if not 0xD800 <= x < 0xE000 and chr(x).isalpha()]
    texts = [" ".join(f"a{x}b" for x in letters[k : k + 500]) for k in range(0, len(letters), 500)]
    encoder = UnitEncoder(vocabulary(name), spaced)
    ids, bounds = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_needs_little_memory_beside_the_ids():
    encoder, texts = UnitEncoder(vocabulary("byte_bpe_50k.json"), True), pa.array(["made up words " * 7000] * 80)
    encoder.encode(texts.slice(0, 1))
    tracemalloc.start()
    try:
        ids, bounds = encoder.encode(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == bounds[-1] and len(bounds) == 81
    assert most < 5 * ids.nbytes


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for values in (np.zeros(0), [0], [1 << 63, 5, 1 << 60, 0], rng.integers(0, 50_000, 3000), rng.integers(0, 2, 2048), rng.integers(0, 1 << 62, 2000) >> rng.integers(0, 62, 2000)):
        values = np.asarray(values, np.uint64)
        assert np.array_equal(simple8b.decode(*simple8b.encode(values), len(values)), values)


def test_token_files_round_trip(spark, docs, rows, nothing):
    path, name = shared_path(spark, "test-tokens"), vocabulary("word_bpe_49k.json")
    token_files.write_tokens(docs, path, name, spaced=False, end_id=2)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    tokenizer, start = UnitEncoder(name, False).tokenizer, 0
    assert [x.id for x in found] == sorted(x[0] for x in rows)
    texts = dict((x[0], x[1]) for x in rows)
    for x in found:
        ids = np.frombuffer(x.ids, "<u4").tolist()
        assert x.start == start and ids == [*tokenizer.encode(texts[x.id] or "", add_special_tokens=False).ids, 2]
        start += len(ids)


def test_packing_keeps_every_id_once(docs, rows, nothing):
    pieces = packing.pack_sequences(docs, vocabulary("byte_bpe_50k.json"), limit=256).toPandas()
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert windows.length.sum().max() <= 256
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in windows)
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    once = pieces[pieces.id == 33]
    assert once.length.sum() == once.doc_tokens.iloc[0] and sorted(once.start)[0] == 0
    assert pieces[pieces.start == 0].shape[0] == len(rows)
    assert packing.pack_sequences(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_best_cuts_match_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(20):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 6, 12))]))
        costs = rng.integers(0, 5, len(places))
        best = {0: 0}
        for k in range(1, len(places)):
            best[k] = min(best[j] + 12 - (places[k] - places[j]) + costs[k] for j in range(k) if places[k] - places[j] <= 12)
        cuts = packing.best_cuts(places, costs, 12)
        index = np.searchsorted(places, cuts)
        assert sum(12 - np.diff(cuts)) + costs[index[1:]].sum() == best[len(places) - 1]


def test_mix_meets_targets(docs, rows, nothing):
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == len(rows)
    sums = plan.fillna({"source": "-"}).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"), held=("source_size", "first"))
    assert (abs(sums.taken - sums.target) <= 1).all() and (sums["size"] == sums.held).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6 and (plan.taken <= 3 * plan["size"]).all()
    again = mixing.mix_plan(docs.repartition(5)).toPandas()
    assert sorted(zip(plan.id, plan.taken, strict=True)) == sorted(zip(again.id, again.taken, strict=True))
    assert mixing.mix_plan(nothing).count() == 0


def test_mixed_rows_are_whole_and_near_their_targets(spark):
    rows = [(k, sentence(k, 20 + k % 30), "abc"[k % 3], "clash", k % 3) for k in range(400)] + [(900, None, None, "clash", 0), (901, "  ", "a", "clash", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, key int")
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    found, whole = mixed.collect(), {x[0]: x for x in rows}
    assert all(tuple(x) == whole[x.doc_id] for x in found) and {900, 901} <= {x.doc_id for x in found}
    sizes = {source: sum(len(x[1].split()) for x in rows if x[1] and x[2] == source) for source in "abc"}
    for source, weight in zip("abc", (1, 2, 3), strict=True):
        taken = sum(len(x.text.split()) for x in found if x.source == source and x.text)
        assert abs(taken - sum(sizes.values()) * weight / 6) <= 25
    assert mixing.mixed_documents(table.limit(0)).count() == 0


def test_fingerprints_and_groups_match_brute_force(docs, rows, nothing):
    def fingerprint(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(x[0], fingerprint(x[1])) for x in rows]
    group = {k: {k} for k in range(len(prints))}
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[a]:
                    group[k] = group[a]
    want = sorted((x, p, min(prints[k][0] for k in group[n])) for n, (x, p) in enumerate(prints))
    found = sorted((x.id, x.fingerprint % (1 << 64), x.component_id) for x in simhash.near_duplicates(docs).collect())
    assert found == want
    assert simhash.near_duplicates(nothing).count() == 0


def test_copies_go_even_if_files_are_split_anew(spark, monkeypatch):
    path, find, key = shared_path(spark, "test-copies"), simhash.near_duplicates, "spark.sql.files.maxPartitionBytes"
    texts = [(k, sentence(k // 2, 60)) for k in range(80)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(8, "doc_id").write.parquet(path)

    def then_split_anew(*given):
        found = find(*given)
        spark.conf.set(key, "1k")
        return found

    monkeypatch.setattr(simhash, "near_duplicates", then_split_anew)
    try:
        kept = simhash.without_near_duplicates(spark.read.parquet(path)).collect()
    finally:
        spark.conf.unset(key)
    assert sorted(x.text for x in kept) == sorted({x for _, x in texts})


def test_sliced_comparison_finds_all_close_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = base[rng.integers(0, 20, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
    group = np.sort(rng.integers(0, 4, 600))
    for radius in (1, 3, 4):
        found = {(int(a), int(b)) for x, y in simhash.close_pairs(group, prints, radius) for a, b in zip(x, y, strict=True)}
        want = {(a, b) for a in range(600) for b in range(a + 1, 600) if group[a] == group[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}
        assert found == want


def test_toxicity_reads_disguised_words(spark, nothing):
    # Labels and disguised spellings are made up for the test.
    texts = [(k, sentence(k, 30) + (" you moron " if k % 4 == 0 else " ")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in texts], "doc_id long, toxic int")
    lexicon = toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    tests = ["a m0r0n here", "m.o.r.o.n", "mooooron!", "such a m o r o n", "MORON", "the river ran", "", None]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id int, text string"), lexicon)
    assert [x.score >= 0.3 for x in found.orderBy("id").collect()] == [True] * 5 + [False] * 3
    assert toxicity.without_toxic(nothing, lexicon).columns == nothing.columns


def test_toxicity_reads_altered_words_with_spaces_inside(spark):
    # Labels and disguised spellings are made up for the test.
    own = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(200)]  # so that no text counts as another's copy
    texts = [(k, f"{sentence(k, 30)} {own[k]}" + (" you moron blunderheadedness" if k % 4 == 0 else "")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in texts], "doc_id long, toxic int")
    judge = toxicity.Judge(toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), labels))
    tests = ["such a m 0 r 0 n", "m o o o r o n", "the mo ron ran", " ".join("blunderheadedness"), "the old river ran by our house in 1 2 3 4 5", "by our old in the"]
    assert (judge.scores(pa.array(tests)) >= 0.3).tolist() == [True] * 4 + [False] * 2


def test_quality_turns_down_noise(spark, docs, nothing):
    good = spark.range(300).selectExpr("id doc_id").toPandas()
    good["text"], good["lang"] = [sentence(k, 60) + "." for k in good.doc_id], "en"
    good = spark.createDataFrame(good)
    model = kneser_ney.fit_quality(good, good.select("doc_id"))
    noise = [(0, sentence(1, 50), "en"), (1, "%%% ### $$$ " * 20, "en"), (2, "XQ!! ZK!! " * 30, None), (3, None, "en"), (4, "", "xx")]
    found = kneser_ney.judge_quality(spark.createDataFrame(noise, "doc_id int, text string, lang string"), model)
    assert [x.keep for x in found.orderBy("id").collect()] == [True, False, False, False, False]
    costs = model.costs.reshape(-1, kneser_ney.SIZE)
    assert np.allclose(np.exp(-costs.astype(np.float64)).sum(axis=1), 1, atol=1e-3)
    assert kneser_ney.fit_quality(nothing, nothing.select("doc_id")).overall == np.inf


def test_quality_counts_word_order_in_all_trusted_texts(spark):
    # Words made up for the test: no run of four characters tells which word comes before another.
    names = [f"abc{x}xyz" for x in "defghijk"]
    good = [(k, " ".join(names[(k + n) % 8] for n in range(40)), "en") for k in range(60)]
    table = spark.createDataFrame(good, "doc_id long, text string, lang string")
    model = kneser_ney.fit_quality(table, table.select("doc_id"))
    mixed = " ".join(names[(3 * n) % 8] for n in range(40))
    found = kneser_ney.judge_quality(spark.createDataFrame([(0, good[0][1], "en"), (1, mixed, "en")], table.schema), model)
    assert [x.keep for x in found.orderBy("id").collect()] == [True, False]
    assert model.pairs[5] == 60 * 40
    assert [x.doc_id for x in kneser_ney.without_poor(table.limit(3), model).orderBy("doc_id").collect()] == [0, 1, 2]


def test_quality_leaves_nothing_sent_or_shuffled_on_disk(spark, docs):
    sent, files = spark.sparkContext._temp_dir, spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = set(os.listdir(sent))
    kneser_ney.judge_quality(docs, kneser_ney.fit_quality(docs, docs.select("doc_id"))).count()
    assert set(os.listdir(sent)) <= before
    shuffled = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    known = set(re.findall(r"shuffle_\d+_", files.getAllFiles().mkString(" ")))
    assert stored_lean(shuffled, "counts").count() == 7
    for _ in range(50):  # files go in the background
        left = set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files.getAllFiles().mkString(" ")))
        left = {x for x in left if not any(x.startswith(k) for k in known)}
        if len(left) <= 1:  # that of the last count
            break
        time.sleep(0.1)
    assert len(left) <= 1


def test_lattice_sums_over_all_cuts():
    pieces = lattice.Pieces(vocabulary("piece_bpe_32k.model"))
    weights = dict(zip(pieces.hashes.tolist(), pieces.log_weights.tolist(), strict=True))

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(np.exp(weights[h]) * total(text[n:]) for n in range(1, len(text) + 1) if (h := lattice._hash_of(text[:n])) in weights)

    words = [b"the", b"stones", b"x", "é".encode()]
    assert np.allclose(lattice.log_probabilities(pieces, pa.array(words, pa.binary())), [np.log(total(b" " + w)) for w in words])


def test_likelihood_counts(docs, rows, nothing):
    train = F.col("doc_id") % 5 != 1
    found = likelihood.score_texts(docs, vocabulary("piece_bpe_32k.model"), train).toPandas()
    words = {x[0]: re.findall(r"[^\x20\x09-\x0D]+", (x[1] or "").lower()) for x in rows}
    assert len(found) == len(rows) and all(n == len(words[k]) + 1 for k, n in zip(found.id, found.n_tokens, strict=True))
    assert (found.train_tokens == sum(len(words[x[0]]) + 1 for x in rows if x[0] % 5 != 1)).all()
    assert np.isfinite(found.score).all() and (found.score < 0).all()
    assert likelihood.score_texts(nothing, vocabulary("piece_bpe_32k.model"), train).count() == 0


def test_all_labelled_documents_teach(spark):
    n = 100_003
    docs = spark.range(n).selectExpr("id doc_id", "string(id) text")
    lexicon = toxicity.learn(docs, docs.selectExpr("doc_id", "1 toxic"))
    assert np.isclose(lexicon.prior, (n + 0.5) / (n + 5), rtol=0, atol=1e-10)
