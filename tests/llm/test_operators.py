"""The training-data operators against plain statements of their rules, on small made-up texts with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from paylens.llm import (
    byte_bpe,
    captures,
    components,
    decontamination,
    id_files,
    kneser_ney,
    repeats,
    simhash,
    simple8b,
    toxicity,
    winnowing,
)

WORDS = [f"{a}{b}" for a in ("ba", "ko", "Ti", "lé", "mu", "so", "re") for b in ("n", "rra", "ss", "to,", "x.", "va")]
FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, id long, `key` string, rank string"


def prose(n, seed):
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", " ", "\n"]) for _ in range(n)).strip()


@pytest.fixture(scope="module")
def texts():
    base = prose(400, 1)
    out = {i: prose(20 + 9 * i, i) for i in range(2, 22)}
    out |= {30: base, 31: base, 32: base.replace("\n", " ", 3), 33: base + " tail", 40: "", 41: None, 42: "  \n ", 43: "one", 44: "One"}
    out |= {50: "the " * 2000, 51: "x" * 3000, 52: " a  b   c　d\t\x1ce  "}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 7, "k", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_components_of_paths_stars_and_repeats(spark):
    path = [(i, i + 1) for i in range(100, 112)]
    star = [(1, i) for i in range(2, 60)] + [(5, 5), (None, 3)]
    edges = spark.createDataFrame(path + star + star[:5], "a long, b long")
    roots = {r.node: r.root for r in components.components(edges, "a", "b").collect()}
    assert roots == {i: 100 for i in range(100, 113)} | {i: 1 for i in range(1, 60)}


def test_simhash_against_all_pairs(docs, texts, empty):
    prints = {}
    for i, text in texts.items():
        words = words_of(text)
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_pigeonhole_parts_cover_the_distance():
    together = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n in (0, 1000, 10**7, 10**10):
        parts = simhash.plan_parts(n, together * n / 1000, 4)
        assert sum(t + 1 for _, t in parts) == 5  # one more than the distance: some part must match
        bits = [b for part, _ in parts for b in part]
        assert len(bits) == len(set(bits))


def test_links_of_a_dense_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    chain, value = [], 0
    for bit in range(20):
        value ^= 1 << bit
        chain.append(value)
    fps = spark.createDataFrame([(c,) for c in chain], "fp long")
    roots = {r.root for r in components.components(simhash.link(fps, 1), "u", "v").collect()}
    assert roots == {1}


def test_winnowing(docs, texts, empty):
    rows = {r.doc_id: r for r in winnowing.fingerprints(docs).collect()}
    order = sorted(texts, reverse=True)
    for place, i in enumerate(order):
        own, following = texts[i] or "", texts[order[(place + 1) % len(order)]] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + following[:cut]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[30].fingerprint == rows[31].fingerprint and rows[31].near_next == 1
    assert rows[40].fingerprint == rows[41].fingerprint == ""
    assert winnowing.fingerprints(empty).count() == 0


def plainly_kept(text):
    """The hashes that stay, window by window; of a window's equal hashes the rightmost."""
    grams = winnowing.winnow(text, window=1)[0].tolist()
    width = min(winnowing.WINDOW, len(grams))
    places = {min(range(i, i + width), key=lambda k: (grams[k], -k)) for i in range(len(grams) - width + 1)} if grams else set()
    return [grams[k] for k in sorted(places)], sorted(places)


def test_winnowing_against_every_window(docs, texts):
    def alike(a, b):
        a, b = set(plainly_kept(a)[0]), set(plainly_kept(b)[0])
        return len(a & b) / len(a | b) if a | b else 1.0

    order = sorted(texts, reverse=True)
    follower = {i: texts[order[(place + 1) % len(order)]] or "" for place, i in enumerate(order)}
    for parts in (1, 40):
        rows = winnowing.fingerprints(docs.repartition(parts)).collect()
        assert len(rows) == len(texts)
        for x in rows:
            own = texts[x.doc_id] or ""
            cut = len(own) // 3
            hashes, places = plainly_kept(own)
            assert (x.fingerprint, x.positions) == ("".join(f"{h:08x}" for h in hashes), places)
            assert x.near_next == pytest.approx(alike(own, follower[x.doc_id]))
            assert x.near_edited == pytest.approx(alike(own, own[: len(own) - cut] + follower[x.doc_id][:cut]))


def test_winnowing_finds_edited_copies_of_short_texts(spark):
    r = random.Random(8)
    rows = [(i, "".join(r.choice("abcdefghij é") for _ in range(20 + i % 81))) for i in range(405)]
    found = winnowing.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and all(x.near_edited > 0 and len(x.positions) > 1 for x in found)


def test_winnowing_keeps_the_least_hash_of_every_window(monkeypatch):
    monkeypatch.setattr(winnowing, "_BLOCK", 50)  # several blocks
    text = prose(60, 5)
    kept, places = winnowing.winnow(text, gram=5, window=8)
    marked = set(places.tolist())
    assert all(marked & set(range(i, i + 8)) for i in range(len(text) - 5 - 8 + 2))
    inner = text[40:40 + 12]
    assert set(winnowing.winnow(inner, 5, 8)[0]) & set(kept)


def test_byte_bpe_as_the_library_does(docs, texts, empty, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "CHUNK", 500)
    rows = {r.doc_id: r for r in byte_bpe.round_trip(docs, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        assert rows[i].n_tokens == len(ids) and rows[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.round_trip(empty, ranks).count() == 0


def test_pieces_between_odd_blanks():
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r, parts = random.Random(3), ["a", " ", "  ", "\n", "\t", "'s", "1", "é", ".", "\xa0", "\x1c", "　", "\r\n"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(3000)]
    assert byte_bpe._ranked(ranks)(texts) == [np.array(plain.encode_ordinary(t), "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("seed", range(4))
def test_simple8b_round_trip(seed):
    r = np.random.default_rng(seed)
    values = (2 ** (r.random(r.integers(1, 9000)) * r.choice([1, 17, 64]))).astype(np.uint64)
    blocks = simple8b.pack(values)
    table = np.array([(packed, len(words), n) for words, packed, n in blocks]).T
    assert (simple8b.unpack(np.concatenate([b[0] for b in blocks]), *table) == values).all()


def test_token_id_files(docs, texts, empty):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    plain = Tokenizer.from_str(source)
    plain.encode_special_tokens = True
    rows = {r.doc_id: r for r in id_files.read_ids(id_files.write_ids(docs, source)).collect()}
    start = 0
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert rows[i].start == start and bytes(rows[i].ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)
    assert id_files.read_ids(id_files.write_ids(empty, source)).count() == 0


def test_kneser_ney_against_a_plain_model(docs, texts, empty):
    model = kneser_ney.train(docs)
    pairs, ends = {}, {}
    for text in texts.values():
        words = [*words_of(text), None]
        for pair in zip([0, *words], words):
            pairs[pair] = pairs.get(pair, 0) + 1
            ends[pair[1]] = ends.get(pair[1], 0) + 1
    follows = {w: sum(p[1] == w for p in pairs) for w in ends}
    assert (model.tokens, model.distinct_words, model.distinct_pairs) == (sum(ends.values()), len(ends), len(pairs))
    d, e = model.pair_discounts, model.word_discounts

    def chance(before, word):
        low = (follows[word] - e[min(3, follows[word])]) / len(pairs) + model.unseen
        seen = [n for p, n in pairs.items() if p[0] == before]
        own = pairs.get((before, word), 0)
        return (own - d[min(3, own)] + sum(d[min(3, n)] for n in seen) * low) / sum(seen)

    assert math.isclose(sum(chance("kon", w) for w in ends) + model.unseen * 0, 1 - model.unseen * sum(d[min(3, n)] for p, n in pairs.items() if p[0] == "kon") / sum(n for p, n in pairs.items() if p[0] == "kon"), rel_tol=1e-9)
    rows = {r.doc_id: r for r in kneser_ney.score(docs, model).collect()}
    for i in (2, 5, 40, 41, 43):
        words = [*words_of(texts[i]), None]
        assert rows[i].n_tokens == rows[i].n_known == len(words)
        assert math.isclose(rows[i].score, sum(math.log10(chance(b, w)) for b, w in zip([0, *words], words)), rel_tol=1e-9)
        base = sum(math.log10((ends[w] + 0.5) / (model.tokens + 0.5 * (len(ends) + 1))) for w in words)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    nothing = kneser_ney.score(docs, kneser_ney.train(empty)).collect()
    assert len(nothing) == len(texts) and all(r.score == 0 and r.n_known == 0 for r in nothing)


def test_toxicity_held_out(spark, empty):
    """Made-up insults in otherwise equal texts."""
    r = random.Random(2)
    rows = [(i, prose(40, i) + (" grobzal " + prose(5, i) if i % 4 == 0 else "")) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, r.choice(WORDS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {x.doc_id: x.score for x in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert scores[1000] == scores[1001] < 0.5
    kept = {x.doc_id for x in toxicity.without_toxic(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}
    unlabelled = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()
    assert {x.score for x in unlabelled} == {0.5}
    assert toxicity.score(empty, model).count() == 0


def test_repeated_passage_pasted_into_a_line(spark, empty):
    r = random.Random(9)
    fresh = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))
    passage = fresh(60)
    texts = {1: fresh(80), 2: f"{fresh(30)} {passage} {fresh(30)}", 3: f"é {fresh(11)} {passage.upper()}\n{fresh(9)}", 4: fresh(70), 5: None, 6: "", 7: "a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = repeats.repeated_spans(docs)
    rows = spans.collect()
    assert [(x["rank"], x["kept_in"]) for x in rows] == [(3, [2])]
    cut = texts[3][rows[0]["start"] : rows[0]["end"]]
    assert cut.strip().lower() in passage and len(cut.split()) == rows[0]["words"] >= 40
    rest = {x.doc_id: x.text for x in repeats.without_spans(docs, spans).collect()}
    assert rest == texts | {3: texts[3].replace(cut, "")}
    assert repeats.repeated_spans(empty.select("doc_id", "text")).count() == 0


def test_repeated_lines_and_exact_passages(spark):
    r = random.Random(4)
    fresh = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))
    line, short, block = fresh(9), "Fin.", f"{fresh(6)}\n{fresh(7)}"
    passages = [fresh(n) for n in (20, 25, 30) * 8]
    texts = {1: f"{fresh(8)}\n{line}\n{short}\n\n{block}\n\n{fresh(5)}", 2: f"é{fresh(8)}\n {line.upper()} \n{fresh(4)}\n{short}"}
    texts[3] = f"{fresh(5)}\n\n{block.replace(chr(10), ' ')}\n\n{fresh(5)}"  # the same paragraph on one line
    texts |= {10 + i: f"{fresh(10)} {p} {fresh(10)}" for i, p in enumerate(passages)}
    texts |= {50 + i: f"é {fresh(12)} {p}\n{fresh(9)}" for i, p in enumerate(passages)}
    texts |= {90: "the " * 100, 91: "Once more.", 92: "once  more."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {}
    for x in repeats.repeated_spans(docs).collect():
        cut = texts[x["rank"]][x["start"] : x["end"]]
        assert len(cut.split()) == x["words"]
        found.setdefault(x["rank"], []).append((" ".join(cut.lower().split()), x["kept_in"]))
    assert sorted(found.pop(2)) == sorted([(line, [1]), (short.lower(), [1])])
    assert found.pop(3) == [(" ".join(block.split()), [1])]
    assert found.pop(90) == [(" ".join(["the"] * 80), [90])]
    assert found.pop(92) == [("once more.", [91])]
    assert found == {50 + i: [(p, [10 + i])] for i, p in enumerate(passages)}


def plainly_repeated(texts, min_words):
    """Places of the words to remove from each text, by comparing all lines, paragraphs and word sequences."""
    units = []  # rank, first word, word after the last, words, how far behind an equal one of the same text must lie
    for rank, text in texts.items():
        words = text.lower().split()
        at = 0
        for paragraph in re.split(r"\n\s*\n", text):
            lines = [len(line.split()) for line in paragraph.split("\n")]
            begin = at
            for size in filter(None, lines):
                units.append((rank, at, at + size, tuple(words[at : at + size]), 1))
                at += size
            if sum(map(bool, lines)) > 1:
                units.append((rank, begin, at, tuple(words[begin:at]), 1))
        units += [(rank, i, i + min_words, tuple(words[i : i + min_words]), min_words) for i in range(len(words) - min_words + 1)]
    lowest, earliest = {}, {}
    for rank, at, _, words, apart in units:
        lowest[words] = min(rank, lowest.get(words, rank))
        key = rank, words, apart
        earliest[key] = min(at, earliest.get(key, at))
    gone = {rank: set() for rank in texts}
    for rank, at, upto, words, apart in units:
        if lowest[words] < rank or at - earliest[rank, words, apart] >= apart:
            gone[rank] |= set(range(at, upto))
    return gone


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_spans_against_all_units(spark, seed):
    r = random.Random(seed)
    breaks = [" "] * 9 + ["  ", "\n", "\n", "\n\n", " \n \n"]
    some = ["ab", "Ab", "é", "c", "dd", "e.", "ff", "gh", "i", "jk"]
    texts = {i: "".join(r.choice(some[: 3 + i % 8]) + r.choice(breaks) for _ in range(r.randint(1, 60))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    removed = {rank: set() for rank in texts}
    for span in repeats.repeated_spans(docs, min_words=7).collect():
        places = [m.span() for m in re.finditer(r"\S+", texts[span["rank"]])]
        inside = {k for k, (a, b) in enumerate(places) if span["start"] <= a and b <= span["end"]}
        assert inside == {k for k, (a, b) in enumerate(places) if a < span["end"] and b > span["start"]}  # no word is cut
        assert len(inside) == span["words"]
        removed[span["rank"]] |= inside
    assert removed == plainly_repeated(texts, 7)


def test_phrases_of_different_texts_are_no_repeated_passage(spark):
    r = random.Random(6)
    fresh = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))
    whole = fresh(75).split()
    phrases = [" ".join(whole[i : i + 19]) for i in range(0, 57, 4)]  # together they cover every word
    texts = [(i, f"{fresh(20)} {p} {fresh(20)}") for i, p in enumerate(phrases)] + [(99, " ".join(whole))]
    assert not [x for x in repeats.repeated_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect() if x["rank"] == 99]


def test_benchmark_leaks(spark, docs, empty):
    questions = [(1, "Which korra sleeps under the old bridge at night? The grey one."), (2, prose(30, 77)), (3, None), (4, "")]
    items = spark.createDataFrame(questions, "item_id long, text string")
    leaked = prose(90, 80) + " which KORRA sleeps, under the old bridge at night?\nThe grey one " + prose(90, 81)
    half = prose(90, 82) + " which korra sleeps under the old bridge at night? " + prose(90, 83)
    texts = spark.createDataFrame([(7, leaked), (8, half), (9, prose(200, 84)), (10, None)], "doc_id long, text string")
    found = decontamination.leaks(texts, items).collect()
    assert [(x.doc_id, x.item_id) for x in found] == [(7, 1)]
    assert "KORRA" in leaked[found[0].start : found[0].end]
    assert decontamination.leaks(empty, items).count() == 0
    assert decontamination.leaks(texts, items.limit(0)).count() == 0


def plainly_leaked(texts, items, threshold=0.6, overlap=0.6):
    """For each text and item the matches by BM25 and word runs, from the definitions: (score, question, answer)."""
    split = {i: [re.findall(r"\w+", part.lower()) for part in decontamination.split_answer(t)] for i, t in items.items()}
    words = {i: question + answer for i, (question, answer) in split.items()}
    mean = sum(map(len, words.values())) / len(words)
    weight = {}
    for i, own in words.items():
        for w in set(own):
            held = sum(w in other for other in words.values())
            norm = 1.2 * (0.25 + 0.75 * len(own) / mean)
            weight[i, w] = math.log(1 + (len(words) - held + 0.5) / (held + 0.5)) * own.count(w) * 2.2 / (own.count(w) + norm)
    longest, found = max(map(len, words.values())), {}

    def shared(part, passage):
        n = min(3, len(part))
        runs = [{tuple(x[k : k + n]) for k in range(len(x) - n + 1)} for x in (part, passage)]
        return len(runs[0] & runs[1]) / len(runs[0]) if n else 1.0

    for doc, text in texts.items():
        own = re.findall(r"\w+", text.lower())
        for at in range(0, max(1, len(own) - longest), longest):
            passage = own[at : at + 2 * longest]
            for i in items:
                score = sum(weight[i, w] for w in set(words[i]) & set(passage)) / sum(weight[i, w] for w in set(words[i]))
                parts = [shared(part, passage) for part in split[i]]
                if score >= threshold and min(parts) >= overlap:
                    found.setdefault((doc, i), []).append((score, *parts))
    return found


def test_benchmark_leaks_against_plain_scores(spark):
    """Items are pasted whole, with words replaced, and without their answer."""
    r = random.Random(12)
    some = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    fresh = lambda n: [r.choice(some) for _ in range(n)]
    items = {i: f"{' '.join(fresh(r.randint(6, 14)))}? {' '.join(fresh(r.randint(1, 6)))}." for i in range(30)}
    texts = {}
    for doc in range(120):
        pasted = items[r.randrange(30)].split()
        pasted = [r.choice(some) if r.random() < doc % 5 / 30 else w for w in pasted[: len(pasted) - doc % 4 // 2]]
        texts[doc] = " ".join(fresh(r.randint(0, 60)) + pasted + fresh(r.randint(0, 60)))
    tables = [spark.createDataFrame(list(t.items()), f"{c} long, text string") for c, t in (("doc_id", texts), ("item_id", items))]
    found = {(x.doc_id, x.item_id): (x.score, x.question_overlap, x.answer_overlap) for x in decontamination.leaks(*tables).collect()}
    expected = plainly_leaked(texts, items)
    assert found.keys() == expected.keys() and 30 < len(found) < 120
    for key, match in found.items():
        assert match[0] == pytest.approx(max(expected[key])[0])
        assert any(match == pytest.approx(x) for x in expected[key])


def test_block_bounds_drop_no_match():
    items = [prose(12 + i % 9, 200 + i) for i in range(40)]
    index = decontamination.build_index(list(range(40)), items)
    found = decontamination.scan([" ".join(items[i : i + 3]) for i in range(30)], punctuation=False)
    fast = {x[:4] for x in decontamination.retrieve(found, index, 0.5)}
    slow = set()
    for row, start, end in zip(*decontamination._passages(found, index.longest)):
        held = set(found.hashes[start:end].tolist())
        for item in range(40):
            at = [t for t in range(len(index.terms)) if int(index.terms[t]) in held]
            score = sum(index.items.weight[k] for t in at for k in range(index.items.begin[t], index.items.begin[t + 1]) if index.items.column[k] == item)
            if score >= 0.5:
                slow.add((int(row), int(start), int(end), item))
    assert fast == slow and fast


def test_archived_pages_are_found_by_url(spark):
    pages = [(i, f"http://www{i % 3}.example.org/{i % 50}?q#f", f"<p>{i % 70}é</p>") for i in range(200)]
    pages += [(300, None, None), (301, "http://a b\r\n", ""), (302, "http://www0.example.org/0?q", "x" * 3_000_000), (None, "u", "only")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    index = captures.write_index(captures.write_archives(table))
    rows = {r.page_id: r for r in captures.read_records(captures.look_up(index, table)).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=page)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert tuple(rows[page])[1:] == (len(raw), digest, "response" if first == page else "revisit", None if first == page else first)
    one = captures.look_up(index, spark.createDataFrame([("https://WWW1.example.org:8080/1?q",), ("http://no.such/",)], "url string"))
    assert sorted(r.page for r in one.collect()) == [i for i in range(200) if i % 3 == 1 and i % 50 == 1]
    none = captures.write_index(captures.write_archives(table.limit(0)))
    assert captures.look_up(none, table).count() == 0


def test_fold_is_the_crc_of_the_id(docs, texts):
    rows = docs.select("doc_id", kneser_ney.fold().alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in rows)
