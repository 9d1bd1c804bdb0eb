"""The corpus operators against brute-force versions, exact round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import byte_bpe, decontaminate, hash_ring, importance, line_dedup, quality_cutoffs, simhash, splitting, token_blocks, token_counts, toxicity
from strata.session import new_run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACE = " \t\n\x0b\x0c\r"
WORDS = "river stone window market garden letter winter bridge castle engine forest island mirror needle orange pepper".split()
# Texts made up to hold what seldom occurs.
ODD = [None, "", " ", "\n\n", "a", "A a a", "don't  stop\t \n now", "\0x y", "é　ñ 漢字🙂 !!", "<|endoftext|> x", "ab" * 30_000, "one\n" * 50, "#$% && || <>" * 9]


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    made = ODD + [sentence(i) for i in range(12)] + [sentence(3)] * 3 + [sentence(3) + " Extra.", "A Shared Line of some length\nown " + sentence(40)]
    made += [f"  a shared LINE of some length\t\n{sentence(i, 9)}\nÉ line with accents, long enough" for i in range(50, 55)]
    return list(enumerate(made, start=7))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """All columns of documents, and some whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", "s", None, "mine", i, 0.5) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, component_id bigint, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, 1, 0) for i, _ in texts], "doc_id bigint, quality int, toxic int")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_byte_bpe_equals_tiktoken(docs, texts, nothing):
    other = tiktoken.Encoding("other", pat_str=splitting.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    got, ids = by_id(byte_bpe.round_trip_digests(docs, RANKS)), by_id(byte_bpe.encode_documents(docs, RANKS))
    for i, text in texts:
        want = other.encode_ordinary(text or "")
        assert ids[i]["token_ids"] == want and got[i]["n_tokens"] == len(want)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.round_trip_digests(nothing, RANKS).count() == 0
    bpe, rng = byte_bpe.load(RANKS), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\t\r\x1c\xa0aàßéthe ing'sre'll12#*漢🙂,.", k=rng.randint(0, 30)))
        assert bpe.encode(text).tolist() == other.encode_ordinary(text)


def test_token_blocks_round_trip(spark, docs, texts, nothing):
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        for high in (1, 2, 50_000, 1 << 32):
            ids = np.where(rng.random(n) < 0.02, 2**32 - 1, rng.integers(0, high, n)).astype("<u4")
            assert (token_blocks.unpack_ids(*token_blocks.pack_ids(ids), n) == ids).all()
    path = f"{new_run_dir(spark, 'test')}/ids"
    token_blocks.write_token_blocks(docs, TOKENIZER, 2, path)
    got, plain, start = by_id(token_blocks.read_token_digests(spark, path)), Tokenizer.from_file(TOKENIZER), 0
    plain.encode_special_tokens = True
    for i, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_blocks.write_token_blocks(nothing, TOKENIZER, 2, path + "0")
    assert token_blocks.read_token_digests(spark, path + "0").count() == 0


def test_token_counts_follow_edits(spark, texts):
    other, rng = token_counts._encoder(RANKS), random.Random(2)
    rows = []
    for i, text in texts:
        now, edits = text or "", []
        for _ in range(6):
            start = rng.randint(0, len(now))
            end = min(len(now), start + rng.choice([0, 1, 3, 700]))
            edits.append((start, end, rng.choice(["", " ", "x", "\n", " new words", "don't"])))
            now = now[:start] + edits[-1][2] + now[end:]
        rows.append((i, text, edits if i % 7 else None, now if i % 7 else text or ""))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, edits array<struct<start:int,end:int,text:string>>, after string")
    got = by_id(token_counts.recount(token_counts.with_token_trees(table, RANKS), RANKS))
    for i, text, _, now in rows:
        assert (got[i]["tokens_before"], got[i]["tokens_after"]) == (len(other(text or "")) // 4, len(other(now)) // 4)


def test_near_duplicates_equal_all_pairs(spark, docs, texts, nothing):
    marks = {i: simhash.fingerprint(t or "") & (1 << 64) - 1 for i, t in texts}
    want = {i: min(j for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    while (further := {i: want[want[i]] for i in want}) != want:
        want = further
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{marks[i]:016x}", want[i]) for i in marks}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprint_by_definition():
    words = sentence(5).lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(sentence(5)) & (1 << 64) - 1 == want


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("spread", [9, 64])
def test_shards_lose_no_link(spread, max_bits):
    """Clusters too dense for any ball, and scattered values."""
    rng = np.random.default_rng(spread)
    flips = (rng.random((1500, 64)) < 2 / spread) & (np.arange(64) < spread * 2)
    values = np.unique(np.packbits(flips, axis=1).view("u8")[:, 0])
    names = np.arange(len(values))
    tree = simhash.fit_tree(values[::7], 6, max_bits)
    a, b = (np.concatenate(x) for x in zip(*[p for _, rows in simhash.shards_of(values, tree, max_bits) for p in simhash.links(values[rows], names[rows], max_bits)]))
    all_a, all_b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
    assert (simhash._least_linked(len(values), a, b) == simhash._least_linked(len(values), all_a, all_b)).all()


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_full_cube_is_one_component(max_bits):
    """All values of 11 bits: each has neighbours one bit away, and no ball divides them."""
    values = np.arange(1 << 11, dtype="u8")
    a, b = (np.concatenate(x) for x in zip(*simhash.links(values, np.arange(len(values)), max_bits)))
    assert not simhash._least_linked(len(values), a, b).any()


def test_line_dedup_by_definition(docs, texts, nothing):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(fold)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    assert len(keeper) >= 3
    got, dropped = by_id(line_dedup.line_report(docs)), by_id(line_dedup.drop_shared_lines(docs))
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(line.strip(SPACE).translate(fold), i) == i]
        assert tuple(got[i]) == (i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert dropped[i]["text"] == (None if text is None else "\n".join(kept))
    assert line_dedup.line_report(nothing).count() == 0


def test_shards_are_even_and_stable(spark, docs, nothing):
    table = spark.range(4001).withColumnRenamed("id", "doc_id")
    placed = {n: [tuple(r) for r in hash_ring.assign_shards(table, n).collect()] for n in (8, 9)}
    for n, rows in placed.items():
        slots = defaultdict(list)
        for _, shard, slot in rows:
            slots[shard].append(slot)
        assert len(slots) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    before = {i: s for i, s, _ in placed[8]}
    assert sum(before[i] != s for i, s, _ in placed[9]) < 4001 / 3  # dealing out anew would move eight in nine
    assert hash_ring.assign_shards(docs.select("doc_id"), 8).count() == docs.count()
    assert hash_ring.assign_shards(nothing.select("doc_id"), 8).count() == 0


def test_quality_counts_by_definition(docs, texts, labels, nothing):
    got = by_id(quality_cutoffs.judge(docs, labels))
    for i, text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        triples = list(zip(words, words[1:], words[2:]))
        counts = Counter(triples)
        covered = {at + k for at, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
        want = (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert tuple(got[i])[1:] == (*want, failed, not failed)  # too few labels to certify any cutoff
    assert quality_cutoffs.judge(nothing, labels.limit(0)).count() == 0


def test_cutoffs_are_certified(spark):
    """Good documents never have symbols; one in ten repeats its lines."""
    good = spark.range(3000).selectExpr("id AS doc_id", "'en' AS lang", "100L AS n_words", "500L AS word_chars", "0L AS n_repeat_words", "10L AS n_lines", "IF(id % 10 = 0, 9L, 0L) AS n_dup_lines", "0L AS n_symbols")
    rules = {r["rule"]: r["cutoff"] for r in quality_cutoffs.certify(good, good.selectExpr("doc_id", "1 AS quality")).collect()}
    assert rules == {"symbols_per_word": 0.1, "chars_per_word": 10.0}
    chance = spark.range(1).select(quality_cutoffs.at_most(F.lit(3), F.lit(100), 0.05)).first()[0]
    assert chance == pytest.approx(0.2578386, abs=1e-6)


def test_toxicity_on_held_out_rows(spark, docs, nothing):
    """Invented insults with changing endings, in rows that are made up for the test."""
    rng = random.Random(4)
    rows = [(i, sentence(i) + (f" you {rng.choice(['grobnik', 'grobnak', 'zartling'])}{rng.choice('aeiou')}!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scores = {i: r["score"] for i, r in by_id(toxicity.toxicity_scores(table, table)).items()}
    held = [(i, toxic) for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(held) > 200 and all((scores[i] >= toxicity.REJECT_FROM) == bool(toxic) for i, toxic in held)
    kept = toxicity.drop_toxic(table.withColumn("score", table.doc_id), table)
    assert kept.columns == ["doc_id", "text", "toxic", "score"] and not kept.where("toxic = 1").count()
    assert toxicity.toxicity_scores(docs, table.limit(0)).count() == docs.count()
    assert toxicity.toxicity_scores(nothing, table.limit(0)).count() == 0


def test_short_insults_are_learned(spark):
    """Insults of two and three letters, in rows that are made up for the test."""
    rows = [(i, sentence(i) + (f" you {('zug', '漢字')[i % 8 // 4]}!" if i % 4 == 0 else " zugabe."), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert set(toxicity.learn_stems(table)) == {"zug", "漢字"}
    scores = {i: r["score"] for i, r in by_id(toxicity.toxicity_scores(table, table)).items()}
    assert all((scores[i] >= toxicity.REJECT_FROM) == bool(toxic) for i, _, toxic in rows)


def test_clauses_weigh_attacks():
    score = toxicity.Grammar({"grob": 1.0}).strength
    assert score("you grobnik") > score("a grobnik") > score("not a grobnik") > 0
    assert score("I will kill you") > score("he said, kill time") == 0 == score("")


def test_leaks_are_found_verbatim_and_reworded(spark, docs, texts, nothing):
    rng = random.Random(6)
    coin = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    items = [(i, " ".join(coin() for _ in range(30)) + ". " + " ".join(coin() for _ in range(6)) + ".") for i in range(40)]
    reworded = lambda text: " ".join("other" if k % 8 == 3 else w for k, w in enumerate(text.split()))
    rows = [(1000 + i, f"{sentence(i)} {t if i % 2 else reworded(t)} {sentence(i + 1)}") for i, t in items[:20]]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([*items, (97, ""), (98, None), (99, "...")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(table, benchmark).collect()}
    assert found == {(1000 + i, i) for i in range(20)}
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert decontaminate.find_leaks(nothing, benchmark).count() == decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_among_rarer_words(spark):
    """Verbatim items of 15 common words, between rarer words of other items, against a plain search."""
    rng = random.Random(8)
    rare = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(600)]
    items = [(i, " ".join(rng.choices(WORDS, k=15))) for i in range(30)] + [(100 + i, " ".join(rare[i * 30 : i * 30 + 30])) for i in range(20)]
    around = lambda: " ".join(rng.sample(rare, 40))
    rows = [(i, f"{around()} {items[i % 30][1].replace(' ', ' - ', i % 2)} {around()}") for i in range(240)]
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    want = {(doc, item) for doc, text in rows for item, wanted in items if wanted in text.replace(" - ", " ")}
    assert len(want) >= 240 and want <= found


def test_reworded_items_are_found_at_every_offset(spark):
    """Items of 32 words, 12 of them replaced, at every offset to the windows."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(960)]
    items = [(i, " ".join(words[i * 32 : i * 32 + 32])) for i in range(30)]
    replaced = {k * 32 // 12 for k in range(12)}
    reworded = lambda text: [rng.choice(words) if k in replaced else w for k, w in enumerate(text.split())]
    rows = [(i, " ".join(rng.sample(words, 40 + i // 30) + reworded(items[i % 30][1]) + rng.sample(words, 60))) for i in range(480)]
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found == {(i, i % 30) for i in range(480)}


def test_importance_sample_prefers_the_target(spark, docs, labels, nothing):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:8] if i % 2 else WORDS[8:], k=50)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    drawn = importance.resample(table, table, share=0.5).collect()
    assert sorted(r["sample_rank"] for r in drawn) == list(range(1, 201)) and all(r["doc_id"] % 2 for r in drawn)
    assert importance.resample(docs, labels, share=1.0).count() == docs.count()
    assert importance.resample(nothing, labels).count() == 0


def test_first_lines_come_from_a_secondary_sort(docs, monkeypatch):
    """Lines are sorted by hash, document and position in their ranges, without a shuffle after the one by range."""
    plans = []
    monkeypatch.setattr(line_dedup, "store", lambda df, job: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    line_dedup.keep_bitmaps(docs)
    firsts = plans[1][plans[1].index("Window") :]
    assert re.search(r"Sort \[h#\w+ ASC NULLS FIRST, g#\w+ ASC NULLS FIRST, doc_id#\w+ ASC NULLS FIRST, at#\w+ ASC", firsts)
    assert firsts.index("Sort [") < firsts.index("Exchange rangepartitioning") and "hashpartitioning" not in firsts
