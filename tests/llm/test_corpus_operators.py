import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quietude.llm import (extraction, language, licenses, mixing, packing, quality, shared, sharding, simhash, spotsigs,
                          vectors)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def connected(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(1, 5), (5, 3), (70, 70)]
    found = dict(shared.components(spark, spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 61)}, 1: 1, 3: 1, 5: 1}


def test_running_positions_over_buckets(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS k", "id", "id % 7 AS v", "id div 100 AS part")
    got = shared.running(rows, ["k"], ["part"], ["id"], "v").collect()
    before = defaultdict(list)
    for r in sorted(got, key=lambda r: r["id"]):
        assert r["rank"] == len(before[r["k"]]) and r["before"] == sum(before[r["k"]])
        before[r["k"]].append(r["v"])


def test_shards_are_even_and_keep_groups(spark, odd_documents, no_documents):
    got = sharding.balanced_shards(spark, odd_documents, 7).collect()
    per = defaultdict(list)
    for r in got:
        per[r["shard"]].append(r["slot"])
    total = odd_documents.count()
    assert len(got) == total and {len(v) for v in per.values()} <= {total // 7, -(-total // 7)}
    assert all(sorted(v) == list(range(len(v))) for v in per.values())
    copies = Counter(r["shard"] for r in got if r["doc_id"] and 100 <= r["doc_id"] < 130)
    assert len(copies) <= 5  # 30 copies need at least three shards of twelve
    assert len({r["shard"] for r in got if r["doc_id"] == 5}) == 1
    assert {r["doc_id"]: r["size"] for r in got}[200] == 16
    assert sharding.balanced_shards(spark, no_documents, 7).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, odd_documents, no_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    codes = {i: plain_simhash(t) for i, t in texts.items()}
    got = simhash.near_duplicates(spark, odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert all(r["fingerprint"] % 2**64 == codes[r["doc_id"]] for r in got)
    ids = [i for i in codes if i is not None]
    expected = connected(ids, [(a, b) for a in ids for b in ids if (codes[a] ^ codes[b]).bit_count() <= 3])
    assert all(r["component_id"] == expected[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert simhash.near_duplicates(spark, no_documents).count() == 0


def test_trees_find_every_near_fingerprint(spark, monkeypatch):
    random = np.random.default_rng(3)
    codes = random.integers(0, 2**63, 300, np.uint64)
    for _ in range(4):  # chains of near codes
        codes = np.concatenate([codes, codes[:150] ^ (np.uint64(1) << random.integers(0, 64, 150, np.uint64))])
    codes = np.unique(codes).view(np.int64)
    near = np.bitwise_count(codes[:, None].view(np.uint64) ^ codes.view(np.uint64)) <= 3
    expected = connected(codes.tolist(), [(int(codes[i]), int(codes[j])) for i, j in zip(*np.nonzero(near)) if i < j])
    assert connected(codes.tolist(), simhash.tree_links(codes, 3)) == expected
    monkeypatch.setattr(simhash, "TREE_ROWS", 3)  # chunks of trees meet in pairs
    table = spark.createDataFrame([(int(c),) for c in codes], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.linked_fingerprints(spark, table).collect()]
    assert connected(codes.tolist(), links) == expected


def test_targets_share_out_what_small_sources_cannot_give(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 90}
    total = sum(sizes.values())
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"), total).collect()}
    weights, capped = {"a": 1, "b": 2, "c": 3, None: 1}, set()
    while True:
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        more = {s for s in sizes if s not in capped and weights[s] * level > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    assert got == {s: pytest.approx(3 * sizes[s] if s in capped else weights[s] * level) for s in sizes}


def test_mix_comes_near_its_targets(spark, odd_documents, no_documents):
    got = mixing.mixed_sources(spark, odd_documents).collect()
    again = mixing.mixed_sources(spark, odd_documents.repartition(3)).collect()
    key = lambda rows: sorted((str(r["doc_id"]), r["size"], r["taken"]) for r in rows)
    assert len(got) == odd_documents.count() and key(got) == key(again)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.01, abs=5) for s in target)
    assert mixing.mixed_sources(spark, no_documents).count() == 0


def test_small_sources_reach_their_targets_beside_large_ones(spark):
    sizes = {"a": 6_000_000, "b": 300, "c": 1_100, "d": 18_000_000, "e": 7}
    docs = spark.range(200).selectExpr("id AS doc_id", "array('a', 'b', 'c', 'd', 'e')[id % 5] AS source").join(
        spark.createDataFrame([(s, -(-n // 40)) for s, n in sizes.items()], "source string, words long"), "source").selectExpr(
        "doc_id", "source", "repeat('w ', cast(words AS int)) AS text")
    got = mixing.mixed_sources(spark, docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 5
    for r in got:
        assert r["taken"] == pytest.approx(r["target"], rel=0.005, abs=5)


# made-up pages: one with an article, one whose sidebar is longer than its article, and odd ones
ARTICLE = ("<html><head><title>T</title></head><body><header>Top</header><nav><a href='/'>Home</a></nav>"
           "<div class='story-12'><h1>Head&amp;line</h1><p>First  part<br>goes on <b>here</b>.<p>{}</div>"
           "<div class='comments'><p>Nice!</p></div><div class='links-3'><p>{}</p></div><form>Mail</form>"
           "<script>var t = '</p><p>no</p>';</script><footer>End</footer></body></html>")


def test_pages_of_a_host_agree_on_the_container(spark):
    long, rows = "A sentence of the article. " * 20, []
    for i in range(6):
        rows.append((i, f"https://site.example/{i}", ARTICLE.format(long.strip(), "Short."), "x"))
    rows += [(10, "http://site.example/short", ARTICLE.format("Brief.", "Words beside the story. " * 9), "x"),
             (11, None, None, "x"), (12, "http://other.example", "", "x"), (13, "nonsense", "just <i>text</i> <", "x")]
    got = {r["page_id"]: r for r in extraction.extract_pages(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    assert len(got) == len(rows)
    assert got[0]["text"] == f"Head&line\nFirst part goes on here.\n{long.strip()}"
    assert got[10]["text"] == "Head&line\nFirst part goes on here.\nBrief."
    assert [got[i]["text"] for i in (11, 12, 13)] == ["", "", "just text <"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def texts_of_pages(spark, pages):
    """Main texts of made-up pages of one host."""
    table = spark.createDataFrame([(i, f"https://made-up.example/{i}", p) for i, p in enumerate(pages)],
                                  "page_id long, url string, html string")
    return [r["text"] for r in extraction.extract_pages(spark, table).orderBy("page_id").collect()]


def test_title_and_lead_beside_the_body_belong_to_the_article(spark):
    long = ("A sentence of the article. " * 20).strip()
    page = ("<body><nav><a href='/'>Home</a></nav><div class=post><h1>Title {0}</h1><div class=lead>What the article number {0} "
            "is about.</div><div class=body><p>{1}</p></div><div class=tags><a href='/t'>One tag</a></div></div>"
            "<div class=more><a href='/a'>Another article to read</a> <a href='/b'>And one more of them</a></div></body>")
    for i, text in enumerate(texts_of_pages(spark, [page.format(i, long) for i in range(4)])):
        assert text.startswith(f"Title {i}\nWhat the article number {i} is about.\n{long}") and "Another" not in text


def test_articles_in_wrappers_that_look_like_side_parts(spark):
    long = ("A sentence of the article. " * 20).strip()
    inner = "<nav><a href='/'>Home</a></nav><div class=text><p>{}</p></div><div class=comments><p>{}</p></div>"
    for wrapper in ("<form action='/x'>{}</form>", "<div class='content has-sidebar'>{}</div>", "<div class=no-sidebar>{}</div>"):
        page = f"<body>{wrapper.format(inner)}<footer>The end of the page</footer></body>"
        got = texts_of_pages(spark, [page.format(long, "Nice!")] * 4 + [page.format("Brief.", "A long comment on it. " * 9)])
        assert got == [long] * 4 + ["Brief."]
    assert texts_of_pages(spark, [f"<body><form><article><p>{long}</p></article></form></body>"]) == [long]


def test_quality_on_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = quality.quality_scores(spark, docs, labels, held_out).where("held_out").join(labels, "doc_id").collect()
    assert len(got) > 50 and np.mean([r["predicted"] == r["quality"] for r in got]) > 0.95
    changed = labels.withColumn("quality", F.when(held_out, 0).otherwise(F.col("quality")).cast("int"))
    again = {r["doc_id"]: r["score"] for r in quality.quality_scores(spark, docs, changed, held_out).collect()}
    assert all(again[r["doc_id"]] == r["score"] for r in got)


def test_quality_learns_from_the_whole_text(spark):
    # made-up texts: all begin alike, bad ones turn into noise after 5,000 characters
    opening = "The river runs past the old houses of the town. " * 105
    clean, noise = ("Every winter the boats return to the harbour %d. " * 40, "$$ %d @@ win!! 0x0 ;;; " * 80)
    rows = [(i, opening + " ".join([(clean, noise)[i % 2].replace("%d", str(i * j)) for j in range(4)])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = quality.quality_scores(spark, docs, docs.selectExpr("doc_id", "int(1 - doc_id % 2) AS quality"), F.col("doc_id") >= 60)
    assert all(r["predicted"] == 1 - r["doc_id"] % 2 for r in got.where("held_out").collect())


def test_quality_of_odd_texts(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(20)] + [(21, None, "x")], "doc_id long, quality int, text string")
    got = quality.quality_scores(spark, odd_documents, labels, carry=["source"]).collect()
    assert len(got) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"]: r["score"] for r in got}[200] == 0
    unlabelled = quality.quality_scores(spark, odd_documents, labels.limit(0)).where("doc_id = 1").first()
    assert unlabelled["score"] == 0.5
    assert quality.quality_scores(spark, no_documents, labels).count() == 0


def test_language_on_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = language.identify_languages(spark, docs, held_out, carry=["lang"]).where("held_out and lang is not null").collect()
    assert len(got) > 100 and np.mean([r["lang_pred"] == r["lang"] for r in got]) > 0.98


def test_rare_languages_are_learnt_beside_a_frequent_one(spark):
    # made-up texts: many English ones and three in Finnish
    common = spark.range(3000).selectExpr("id AS doc_id", "concat('the river runs through the old town ', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([(5000 + i, t, "fi") for i, t in enumerate([
        "joki virtaa vanhan kaupungin halki", "talvella järvi on jäässä ja metsä hiljaa", "kaupungin talot ovat vanhoja"])], common.schema)
    assert set(language.language_prototypes(spark, common.union(rare), 20)) == {"en", "fi"}
    got = language.identify_languages(spark, common.union(rare), training_docs=20).where("doc_id >= 5000").collect()
    assert [r["lang_pred"] for r in got] == ["fi"] * 3


def test_language_of_odd_texts(spark, odd_documents, no_documents):
    got = language.identify_languages(spark, odd_documents).collect()
    assert len(got) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {200, 201, 202, 203}
    assert language.identify_languages(spark, odd_documents.withColumn("lang", F.lit(None).cast("string"))).where(
        "lang_pred <> 'und'").count() == 0
    assert language.identify_languages(spark, no_documents).count() == 0


def test_fingerprints_of_documents_and_their_edited_copies(spark, odd_documents, no_documents, monkeypatch):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    monkeypatch.setattr(spotsigs.with_successor, "__defaults__", (10,))  # several blocks
    got = {r["doc_id"]: r for r in spotsigs.fingerprint_documents(spark, docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for one, following in zip(order, order[1:] + order[:1]):
        text, half = texts[one], len(texts[one]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert got[one]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, other = set(spotsigs.spot_signatures(text).tolist()), set(spotsigs.spot_signatures(texts[following]).tolist())
        assert set(spotsigs.decode(got[one]["fingerprint"]).tolist()) == own
        assert got[one]["near_next"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0)
    assert spotsigs.fingerprint_documents(spark, odd_documents).count() == odd_documents.count()
    assert spotsigs.fingerprint_documents(spark, odd_documents.where("doc_id = 1")).first()["near_next"] == 1
    assert spotsigs.fingerprint_documents(spark, no_documents).count() == 0


def test_likeness_is_pruned_by_length():
    few, many = np.arange(3, dtype=np.uint32), np.arange(10, dtype=np.uint32)
    assert spotsigs.likeness(few, many) == 0.3 and spotsigs.likeness(few, many, 0.5) == 0


def test_token_ids_are_those_of_the_whole_text():
    known = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["", " ", "I'm he'll 's 123 a1b2", "Straße ﬁ ½ Ⅷ 日本語", "ΑΣ İb é J̌ a\x1cb a\x85b", "x <|endoftext|>, y,"]:
        assert np.frombuffer(known.ids(text), "<u4").tolist() == known.whole.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_whole(spark, odd_documents, no_documents):
    got = packing.pack(spark, odd_documents, length=256).collect()
    whole = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).whole
    expected = Counter()
    for r in odd_documents.collect():
        ids = np.array(whole.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        expected.update((r["doc_id"], i, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                        for i, at in enumerate(range(0, len(ids), 256)))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 256) + 2
    assert packing.pack(spark, no_documents).count() == 0


def test_plan_fills_sequences_where_the_pieces_allow_it():
    plan = packing.packing_plan({1200: 10, 848: 6, 424: 8, 2048: 3}, 2048)
    assert (plan["last_rank"] - plan["first_rank"] + 1)[plan["offset"] == 0].sum() == 13


def test_licence_names_match_a_plain_search(spark, odd_documents, no_documents):
    # made-up licence lines
    rows = [(1, "Released under the MIT License."), (2, "GNU General Public-License; apache license, CC BY 4.0 cc by"),
            (3, None), (4, ",, "), (5, "mit licensed"), (6, "x " * 500 + "Apache\nLicense"), (6, "mit"), (7, "été MIT license"),
            (8, "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
                "associated documentation files"), (9, "GNU Lesser General Public License")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in
                 licenses.scan_licenses(spark, docs).collect() if r["doc_id"] != 6)
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        starts = [p[0] for p in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({p[1] for p in places}))))
    assert got == sorted(e for e in expected if e[0] != 6)
    labels = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(spark, docs).collect()}
    assert labels[8] == "mit" and labels[9] == "lgpl" and labels[5] == ""
    assert licenses.scan_licenses(spark, odd_documents).count() == odd_documents.count()
    assert licenses.scan_licenses(spark, no_documents).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    base = random.normal(size=(60, 12))
    near = base[:30].repeat(4, 0) + random.normal(scale=0.12, size=(120, 12))
    table = np.concatenate([base, near, base[:5], base[5:8] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string").repartition(3)
    monkeypatch.setattr(vectors, "LEAF", 4)
    for interval in (32, 8192):
        monkeypatch.setattr(vectors, "INTERVAL", interval)
        got = {r["vec_id"]: r for r in vectors.linked_vectors(spark, frame).collect()}
        unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.95
        expected = connected(range(len(table)), [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
        assert len(got) == len(rows)
        for i in range(len(table)):
            assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, expected[i])
            assert got[i]["kept"] == (expected[i] == i)
        assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))
    assert vectors.linked_vectors(spark, frame.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [
    "<a ", "<a \" =\"", "<!", "<div>", "<noscript>", "<div></p>", "<script </script ", "<p class='a", "<div class=\"x y\"><b>", "&#1",
    "<div><article>", "</div", "<p a=\"<p b='"])
def test_broken_pages_are_read_in_linear_time(piece):
    # made-up page of 1 MB that never closes what it opens
    source = "<p>Before it.</p>" + piece * (1_000_000 // len(piece))
    started = time.process_time()
    page = extraction.read_page(source)
    extraction.container_scores(page), extraction.wider_votes(page)
    assert time.process_time() - started < 8
    assert page.blocks[0][1] == "Before it."


def test_parts_of_an_article_stay_whatever_their_names_resemble(spark):
    long = "A long paragraph of plain words that stands in the middle of the article. " * 3
    page = (f"<body><article><p>{long}</p><p class='cookie-recipe'>Mix the butter with sugar.</p><p>So <math><mi>x</mi>"
            "<annotation encoding=tex>\\x</annotation></math> is two.</p><figure class='social-housing' data-class='ad'><figcaption>"
            "Homes &#000065; &#99999999999;</figcaption></figure><p title=\"a > b\"><b class=\"x\"\">Stray</b> \"quotes\" end.</p>"
            "<div class='social-links'>Share this</div><div class='related-posts'>More</div></article>"
            "<div class='site-footer'>All rights reserved</div></body>")
    assert texts_of_pages(spark, [page] * 2) == ["\n".join([
        long.strip(), "Mix the butter with sugar.", "So x is two.", "Homes A �", 'Stray "quotes" end.'])] * 2


def test_repeated_pages_stay_repeated_and_no_pages_give_none(spark):
    page = "<body><article><p>The same page twice in one table.</p></article></body>"
    assert texts_of_pages(spark, [page, None, page]) == ["The same page twice in one table.", "", "The same page twice in one table."]
    empty = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert extraction.extract_pages(spark, empty).collect() == []
