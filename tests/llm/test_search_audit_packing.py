"""Hard negatives, source divergence and packing against brute force, and file handles."""

import collections
import random
import re
import resource

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import divergence, hard_negatives, packing
from paylens.llm.hyperplane_tree import Tree
from paylens.llm.recurring import piece_encoder
from paylens.llm.storage import mapped, saved, shared_folder, write_array


def brute_negatives(rows, anchors, positives, negatives, low, high):
    rows = [r for r in rows if None not in r]
    width = max(len(r[2]) for r in rows)
    x = np.array([[*r[2], *[0] * (width - len(r[2]))] for r in rows])
    found = collections.Counter()
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % anchors:
            continue
        s = (x @ x[a]).tolist()
        order = sorted((i for i in range(len(rows)) if rows[i][0] != anchor), key=lambda i: (-s[i], rows[i][0]))
        for p in [i for i in order if rows[i][1] == label][:positives]:
            near = [i for i in order if rows[i][1] != label and low * s[p] <= 100 * s[i] <= high * s[p]]
            found.update((anchor, rows[p][0], n + 1, rows[i][0], s[p], s[i]) for n, i in enumerate(near[:negatives]))
    return found


@pytest.mark.parametrize("leaf_rows", [10, 100_000])
def test_hard_negatives_against_all_pairs(spark, leaf_rows):
    rnd = np.random.default_rng(4)
    centres = rnd.integers(-40, 40, (12, 6))
    rows = [(i, i % 4, (centres[i % 12] + rnd.integers(-6, 7, 6)).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 3, [7, 7, 7, 7, 7, 7]) for i in range(150)]  # a large group of equal vectors
    rows += [(2000, 1, [9]), (2001, 2, []), (None, 1, [1] * 6), (2002, None, [1] * 6), (2003, 1, None), (2010, 3, [0] * 6)]
    df = spark.createDataFrame(rows, "id long, label long, vector array<long>").withColumn("score", F.lit(1))
    got = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0, 3, 4, leaf_rows=leaf_rows).collect()
    assert collections.Counter(map(tuple, got)) == brute_negatives(rows, 10, 3, 4, 30, 90)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0


def test_tree_leaves_out_only_what_cannot_match():
    rnd = np.random.default_rng(2)
    x = (rnd.integers(-50, 50, (20, 5))[rnd.integers(0, 20, 3000)] + rnd.integers(-4, 5, (3000, 5))).astype(np.int64)
    tree = Tree(x[:500], int((x * x).sum(axis=1).max()), 20)
    tree.widen(x)
    leaf = tree.leaf_of(x)
    low, high = np.full(50, 3000), np.full(50, 4000)
    reach = tree.reached(x[:50], low, high)
    scores = x[:50] @ x.T
    q, row = np.nonzero((scores >= 3000) & (scores <= 4000))
    assert reach[q, leaf[row]].all()
    assert reach.mean() < 0.9  # and some subtrees are left out


def brute_divergence(docs, least, top):
    seen, counts, groups = (collections.defaultdict(collections.Counter) for _ in range(3))
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
        groups[lang][source] += 1
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]
        words = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 5 * len(kept))
        p = {s: {t: share(counts[lang, s][t], words[s]) for t in kept} for s in sources}
        usual = {t: share(sum(counts[lang, s][t] for s in sources), sum(words.values())) for t in kept}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("held", [200, 10**6])
def test_divergence_against_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)
    rnd = random.Random(6)
    words = ["the", "The", "été", "É", "ab1cd", "x-y", "日本", "zz", "q", "ſ"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "c", None, "é"]), " ".join(rnd.choices(words, k=rnd.randint(0, 30)))) for _ in range(400)]
    docs += [("en", "a", "the " * 5000), ("en", "silent", None), ("de", "one", "nur hier"), ("de", "two", ""), ("xx", "alone", "")]
    df = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("term", F.lit("clash"))
    got = {tuple(r) for r in divergence.divergence(df.repartition(3), 5, 4).collect()}
    assert got == brute_divergence(docs, 5, 4)
    assert divergence.divergence(df.limit(0)).count() == 0


def test_plan_uses_every_document_once_and_few_sequences():
    rnd = np.random.default_rng(3)
    for lengths in (rnd.integers(1, 65, 5000), rnd.integers(1, 4, 100), np.full(999, 20), np.array([64, 64, 33, 33, 31, 1])):
        counts = np.bincount(lengths, minlength=65)
        patterns, used = packing.plan(counts), np.zeros(65, int)
        for pattern, times in patterns:
            assert sum(pattern) <= 64
            for n in pattern:
                used[n] += times
        assert (used == counts).all()
        least = max(-(-int(lengths.sum()) // 64), int((lengths > 32).sum()), -(-len(lengths) // (64 // int(lengths.min()))))
        assert sum(times for _, times in patterns) <= 1.01 * least + 1


def test_two_documents_replace_the_smallest_for_a_tighter_fit():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.plan(counts) == [([6, 2, 2], 1), ([3], 1)]


def test_packed_sequences_hold_the_tokenizers_ids(spark, tmp_path):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        settings = f.read()
    texts = [None, "", "A b", "Ünïted\n\nSTATES  of", "word " * 300, "x"] + ["copy of it"] * 40 + [f"text {i} " * (i % 9) for i in range(60)]
    docs = spark.createDataFrame([(i if i % 7 else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = saved(packing.encoded_pieces(docs, settings, 64), "test-pieces")
    placed = saved(packing.packed(pieces, 64), "test-packed")
    sequences = {r.sequence_id: r.ids for r in packing.assembled(placed).collect()}
    rows = placed.collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert all(sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in rows)
    assert {s: len(ids) // 4 for s, ids in sequences.items()} == collections.Counter(s for r in rows for s in [r.sequence_id] * r.length)
    assert max(map(len, sequences.values())) <= 4 * 64
    tokenizer = Tokenizer.from_str(settings)
    expected = collections.Counter()
    for t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        expected.update((i, ids[256 * i : 256 * i + 256]) for i in range(-(-len(ids) // 256)))
    assert collections.Counter((r.piece, r.ids) for r in rows) == expected
    assert packing.packed(saved(packing.encoded_pieces(docs.limit(0), settings, 64), "none"), 64).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_recurring_pieces_encode_as_the_library_does(name, monkeypatch):
    import os

    from paylens.llm import byte_bpe, recurring

    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    monkeypatch.setattr(recurring, "REMEMBERED", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as f:
        settings = f.read()
    tokenizer, rnd = Tokenizer.from_str(settings), random.Random(8)
    tokenizer.encode_special_tokens = True
    texts = ["", " ", "a  b", " \n y", "İstanbul Σας ΑΣ", "it's  I'LL   x", "ﬁ é 日本 12 34", "tab\tx\x85y\x1cz", "<|endoftext|> a<|startoftext|>", "e\u0301 \u0301", "one, two.three,,four. \"five.\", it's, \0,six\0. a, ,b é, 1,5 x."]
    texts += ["".join(rnd.choices(" \n\tabÉé'sS12$.日 \xa0", k=30)) for _ in range(600)]
    texts += [" ".join("".join(rnd.choices("abÉé's1.,,\"日\0"[: rnd.choice([9, 13])], k=4)) for _ in range(6)) for _ in range(600)]
    encode = piece_encoder.__wrapped__(settings)
    for at in range(0, len(texts), 40):
        some = texts[at : at + 40]
        assert encode(some) == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_each_distinct_piece_is_encoded_once():
    """Also those of texts that have to be cut with more care, as they hold blanks side by side."""
    from paylens.llm.byte_bpe import PieceEncoder

    seen = collections.Counter()

    def encode(texts):
        seen.update(texts)
        return [np.frombuffer(t.encode(), np.uint8).astype("<u4").tobytes() for t in texts]

    encoder = PieceEncoder(encode)
    texts = ["A few words\nand  more of them", "B  few other words ", None, "", "C plain text\nof plain words"]
    for _ in range(2):
        assert encoder(texts) == [np.frombuffer((t or "").encode(), np.uint8).astype("<u4").tobytes() for t in texts]
    assert {p: n for p, n in seen.items() if p[:1] in (" ", "\n") and n > 1} == {" words": 2}  # cut with and without care
    assert encoder([]) == []


def test_mapped_files_take_no_handles(spark):
    folder = shared_folder(spark, "many-files")
    limit = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (min(limit[0], 1024), limit[1]))
    try:
        held = [mapped(write_array(folder, str(i), np.array([i])), "<i8") for i in range(1500)]
        assert [int(a[0]) for a in held] == list(range(1500))
        assert not len(mapped(write_array(folder, "empty", np.array([])), "<i8"))
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limit)
