import os
import zlib
from collections import defaultdict

import numpy as np

from quietude.llm import window_fit
from quietude.llm.packing import WordTokens


def test_combinations_fill_the_window():
    sizes, times = window_fit.combinations(np.array([2, 3, 5, 6, 9]), 16)
    assert ((sizes * times).sum(axis=0) == 16).all()
    found = {tuple(sorted((int(s), int(t)) for s, t in zip(a, b) if t)) for a, b in zip(sizes.T, times.T)}
    assert {((2, 8),), ((2, 5), (6, 1)), ((2, 1), (5, 1), (9, 1))} <= found and len(found) == sizes.shape[1]


def test_fit_finds_repeats_that_made_the_counts():
    counts = np.zeros(17)
    counts[[7, 9]] = 40  # 40 times 7 + 9
    counts[[2, 5]] += [60, 30]  # 15 times 3 x 2 + 2 x 5, and 15 of the first length left for others
    sizes, times = window_fit.combinations(np.flatnonzero(counts), 16)
    repeats = window_fit.fit_repeats(counts, sizes, times, 2000)
    covered = sum(np.bincount(s, t * repeats, 17) for s, t in zip(sizes, times))
    assert np.allclose(covered[1:], counts[1:], rtol=0.02) and (repeats >= 0).all()


def test_every_token_lies_in_one_window_without_padding(spark, odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = WordTokens(path)
    got = window_fit.fill_windows(spark, odd_documents, window=64).collect()
    texts, spans, windows = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in odd_documents.collect():
        texts[r["doc_id"]].append(tokens.ids(r["text"] or "") + b"\1\0\0\0")
    for r in got:
        spans[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert spans.keys() == texts.keys()
    for doc_id, copies in texts.items():  # repeated rows of an id hold the same text
        covered = np.zeros(len(copies[0]) // 4, int)
        for r in spans[doc_id]:
            ids = copies[0][4 * r["start"]:4 * (r["start"] + r["length"])]
            assert r["ids_crc32"] == zlib.crc32(ids) and r["doc_tokens"] == len(covered)
            covered[r["start"]:r["start"] + r["length"]] += 1
        assert (covered == len(copies)).all()
    for places in windows.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        total = sum(n for _, n in places)
        assert total <= 64 and total & (total - 1) == 0
    assert sum(sum(n for _, n in p) < 64 for p in windows.values()) <= 6
    assert window_fit.fill_windows(spark, no_documents).count() == 0


def test_most_pieces_stay_whole_where_lengths_match(spark):
    histogram = {n: 1000 - n // 3 for n in range(1, 2049)}
    ranges, windows, left = window_fit.window_plan(histogram)
    tokens = sum(n * length for length, n in histogram.items())
    assert (left * np.arange(2049)).sum() < 0.1 * tokens
    assert windows * 2048 + (left * np.arange(2049)).sum() == tokens
