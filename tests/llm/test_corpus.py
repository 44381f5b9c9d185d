"""Every corpus operator against a brute-force version, on small made-up documents with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import (boilerplate, factors, mixing, packing, quality_model, quality_rules, repeats, sharding, simhash,
                         substrings, vector_search)
from vitrine.llm.queries import tokenizer_definition
from vitrine.llm.suffix_array import suffix_array
from vitrine.session import share_package_with_workers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `__cut` int, size int, spans int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    """Made-up texts: copies, shared passages, periodic and very long texts, nulls, blanks and repeated rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, base = text(60), text(150)
    texts = [text(rng.randint(1, 200)) for _ in range(30)] + [base] * 4 + [base.replace(" ", "\n", 5)]
    texts += [text(20) + "\n" + shared + " " + text(20) for _ in range(5)] + ["be " * 300, "x" * 700, "\t \n", "", None]
    texts += [base[:400] + " changed " + base[400:], text(5000), "A B <|endoftext|> it's, ÇA! 12,5 İstanbul \u0958लम", "## $$ " * 30]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", ""][i % 4], len(t or ""), 1, 2, 3) for i, t in enumerate(texts)]
    return rows + rows[3:5]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_package_with_workers(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def repeated(sequences, window):
    """Per sequence, which items a window covers that starts at least twice anywhere."""
    seen = collections.Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        covered = bytearray(len(s))
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                covered[i:i + window] = b"\1" * window
        yield covered


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_equals_sorted_suffixes(seed):
    rng = random.Random(seed)
    text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 60))] + [0]
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_bytes(docs, rows, empty, crowd):
    texts = [(r[1] or "").encode() for r in rows]
    want = collections.Counter()
    for (i, *_), t, c in zip(rows, texts, repeated(texts, 200)):
        want[i, len(t), len(re.findall(b"\1+", bytes(c))), bytes(x for x, y in zip(t, c) if not y)] += 1
    got = substrings.remove_repeated_bytes(docs, 200, crowd=crowd).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == want
    assert substrings.remove_repeated_bytes(empty, 200).count() == 0


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_words(docs, rows, empty, crowd):
    texts = [WORD.findall(r[1] or "") for r in rows]
    want = collections.Counter((i, len(t), sum(c), " ".join(x for x, y in zip(t, c) if not y))
                               for (i, *_), t, c in zip(rows, texts, repeated(texts, 35)))
    got = factors.remove_repeated_words(docs, 35, crowd=crowd).collect()
    assert collections.Counter(map(tuple, got)) == want
    assert factors.remove_repeated_words(empty, 35).count() == 0


@pytest.mark.parametrize("window,finders", [(200, repeats.finer(repeats.byte_places, repeats.byte_windows, 200)),
                                            (35, repeats.finer(repeats.word_places, repeats.word_windows, 35))])
def test_texts_of_a_crowd_are_parted_into_few_places(window, finders):
    rng = random.Random(8)
    words = [b"%08x" % rng.getrandbits(32) for _ in range(window * 2)]
    text = b"".join(words)[:window * 2] if window == 200 else b" ".join(words)
    windows = finders[-1](text)
    for find, least in zip(finders, (60, 20, 4, 1)) if window == 200 else zip(finders, (8, 4, 1.5, 1)):
        starts, stops, *_ = find(text)
        assert len(windows[0]) >= least * len(starts)
        assert all(((starts <= a) & (b <= stops)).sum() == 1 for a, b in zip(*windows[:2]))


def test_periodic_texts_repeat_themselves(spark):
    rng = random.Random(6)
    for window, longest, remove in ((200, 210, substrings.remove_repeated_bytes), (35, 45, factors.remove_repeated_words)):
        units = [[f"{rng.getrandbits(32):08x}" for _ in range(p)] for p in range(1, longest)]
        if window == 200:
            units = [["".join(u)[:p]] for p, u in enumerate(units, 1)]
        between = "" if window == 200 else " "
        texts = [between.join(u * max(3, 2 + window // p)) for p, u in enumerate(units, 1)]
        split = str.split if between else str.encode
        want = {i: sum(c) for i, c in enumerate(repeated([split(t) for t in texts], window))}
        got = remove(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), window).collect()
        assert {r.doc_id: r.n_removed if between else r.n_bytes - len(r.kept) for r in got} == want


@pytest.mark.parametrize("window,remove", [(200, substrings.remove_repeated_bytes), (35, factors.remove_repeated_words)])
def test_many_equal_rows_and_long_periodic_texts(spark, window, remove):
    rng = random.Random(7)
    word = lambda: f"{rng.getrandbits(32):08x}"
    copied, single, unit = (" ".join(word() for _ in range(n)) for n in (80, 90, 13))
    rows = spark.range(100_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(copied).alias("text"))
    others = spark.createDataFrame([(1, single), (2, (unit + " ") * 8000 + single[:359])], "doc_id long, text string")
    left = remove(rows.union(others), window).groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(F.length("kept")).alias("longest")).collect()
    rest = 50 * 9 - (window == 35)  # the last 50 words; the space before them stays among bytes only
    assert {r.doc_id: (r.n, r.longest) for r in left} == {None: (100_000, 0), 1: (1, rest), 2: (1, 0)}


def test_near_duplicate_groups(docs, rows, empty):
    def fingerprint(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fps = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            group[a] = min(group[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 3)
    got = simhash.near_duplicate_groups(docs, 3, 3).collect()
    assert sorted((r.doc_id, r.fp % 2 ** 64, r.component_id) for r in got) == sorted((r[0], fps[r[0]], group[r[0]]) for r in rows)
    assert simhash.near_duplicate_groups(empty, 3, 3).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4, 5])
def test_close_fingerprints_share_an_anchor(bits):
    rng = np.random.default_rng(bits)
    a = rng.integers(0, 2 ** 64, 300, np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, bits, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [collections.defaultdict(set), collections.defaultdict(set)]
    for side, fps in zip(keys, (a, b)):
        for key, row in zip(*(x.tolist() for x in simhash.anchors(fps, bits))):
            side[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(a)))


def test_shards(docs, rows, empty):
    place = [F.octet_length("text"), sharding.text_number(F.col("lang"))]
    got = sharding.shard_documents(docs, 4, place).collect()
    sizes = collections.Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sum(sizes.values()) / 4 - min(sizes.values()) <= max(r.size for r in got)
    for shard in sizes:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 4, place).count() == 0


def test_copies_share_a_shard_unless_they_outweigh_it(spark):
    rng = random.Random(8)
    # Made-up texts with 1 to 60 copies each, and one whose copies weigh more than three shards.
    copies = [rng.choice([1, 1, 1, 2, 5, 60]) for _ in range(400)] + [3000]
    texts = [f"{i} " + "x" * rng.randint(50, 400) for i in range(400)] + ["y" * 30]
    rows = [(t,) for t, n in zip(texts, copies) for _ in range(n)]
    docs = spark.createDataFrame(rows, "text string").withColumn("doc_id", F.monotonically_increasing_id())
    got = sharding.shard_documents(docs, 40, [F.length("text")]).collect()
    size, shards, weight = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for r in got:
        size[r.shard] += r.size
        shards[r.text_crc32].add(r.shard)
        weight[r.text_crc32] += r.size
    mean = sum(size.values()) / 40
    assert len(got) == len(rows)
    assert all(len(s) == 1 for t, s in shards.items() if weight[t] <= mean)
    assert max(size.values()) <= mean + max(w for w in weight.values() if w <= mean)


def test_mix(docs, rows, empty):
    got = mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    source = {r[0]: r[3] for r in rows}
    total, taken, target, size = 0, collections.Counter(), {}, collections.Counter()
    for r in got:
        s = source[r.doc_id]
        total += r.size
        size[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert all(abs(taken[s] - target[s]) <= max(r.size for r in got if source[r.doc_id] == s) for s in size)
    again = mixing.repeat_documents(docs, [5.0, 2.0, 1.0])
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(empty, [5.0, 2.0, 1.0]).count() == 0


def test_targets_are_shared_again_until_none_is_above(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [5.0, 2.0, 1.0]).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3)


def test_quality_counts_and_verdicts(docs, rows, empty):
    def counts(text):
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                sum(next(repeated([w], 8))))

    got = quality_rules.judge(docs).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted((r[0], *counts(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id: r.kept for r in got}
    assert kept[30] and not kept[len(rows) - 3]  # plain prose stays, a text of symbols goes
    assert quality_rules.judge(empty).count() == 0


def test_usual_ranges_change_smoothly_with_the_size_of_a_group(spark):
    def highest(n):
        lengths = [("a", 15.0)] * n + [("b", 5.0)] * 1000
        rates = spark.createDataFrame([("en", s, 0.0, x, 0.0, 0.0) for s, x in lengths], ["lang", "source", *quality_rules.USUAL])
        return {r.g_source: r.word_length_high for r in quality_rules.usual_ranges(rates).collect()}["a"]

    few, fewer, more, many = map(highest, (20, 199, 200, 900))
    assert few < fewer < more < many and more - fewer < 0.1


def test_frequent_lines_of_a_site_go(spark):
    pages = [(i, "s" if i < 8 else None, f"menu\nown {i}\n\n menu ") for i in range(10)] + [(10, "s", None), (11, "t", "menu")]
    df = spark.createDataFrame(pages, "id int, site string, text string")
    got = {r.id: (r.text, r.n_removed) for r in boilerplate.drop_boilerplate(df, "site", "text", 0.5).collect()}
    assert got[0] == ("own 0\n", 2) and got[9] == ("own 9\n", 2)  # two pages are enough
    assert got[10] == (None, 0) and got[11] == ("menu", 0)  # a single one is not
    copies = spark.createDataFrame([(i, "s", "menu\nown") for i in range(2)], "id int, site string, text string")
    assert [r.n_removed for r in boilerplate.drop_boilerplate(copies, "site", "text", 0.5).collect()] == [0, 0]
    html = spark.createDataFrame([("<p>One <b>two</b></p><script>x<p></script><!-- n --><li>3",)], "h string")
    assert html.select(boilerplate.visible_text(F.col("h"))).first()[0].split() == ["One", "two", "3"]
    html = spark.createDataFrame([("<p>Q &amp; A&nbsp;&lt;b&gt; &amp;lt; x</p>",), (None,)], "h string")
    assert [r[0] and r[0].strip() for r in html.select(boilerplate.visible_text(F.col("h"))).collect()] == ["Q & A <b> &lt; x", None]
    assert boilerplate.drop_boilerplate(df.where("false"), "site", "text", 0.5).count() == 0


def test_tokens_make_a_round_trip_into_full_sequences(docs, rows, empty):
    definition, room = tokenizer_definition(), 256
    tokenizer = Tokenizer.from_str(definition)
    got = packing.pack(packing.token_pieces(docs, definition, room), room).collect()
    want = collections.Counter()
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((i, a // room, a, len(ids[a:a + room]), zlib.crc32(ids[a:a + room].tobytes())) for a in range(0, len(ids), room))
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= room
    assert len(sequences) <= sum(r.length for r in got) / room * 1.05 + 1
    assert packing.pack(packing.token_pieces(empty, definition, room), room).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16))
    vectors[7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] + [1.0] * 15)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, df.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for q in (0, 100, 200, 300):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, *_ in found] == list(range(1, 11)) and all(s == pytest.approx(d[v]) for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(np.argsort(d, kind="stable")[:10].tolist()))
    assert hits >= 36 and {r.query_id for r in got} == {0, 100, 200, 300}
    assert vector_search.nearest_vectors(df.where("false"), df, 10).count() == 0


def test_repeated_queries_and_huge_components(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    huge = [(60, [1.5e308] * 8), (61, [-1.5e308] * 8)]
    df = spark.createDataFrame(vectors + [vectors[0]] * 2 + huge, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, df.where("vec_id in (0, 60)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank) for r in got] == [(q, k) for q in (0, 60) for k in range(1, 6)]
    assert len({r.vec_id for r in got if r.query_id == 0}) == 5


def test_quality_model_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit(docs, labels.where("doc_id % 3 != 1"), "quality", documents=300)
    scores = quality_model.score_documents(docs, model).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scores]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score_documents(odd, model).collect())
    assert quality_model.fit(docs, labels.where("false"), "quality").scorer()(b"any text") == 0.5


def test_grams_of_a_word_are_whole_characters():
    for word in ("abcdef", "çãé", "данные", "数据质量", "é" * 100, "a" * 100):
        marked = f"<{word}>"
        want = [zlib.crc32(word.encode())] + [zlib.crc32(marked[i:i + n].encode(), n) for n in quality_model.GRAMS
                                              for i in range(len(marked) - n + 1)]
        assert list(quality_model.features(word.encode())) == [h % quality_model.BUCKETS for h in want]


def test_quality_model_reads_words_to_their_end():
    rng = random.Random(4)
    # Made-up texts without spaces that differ by class only behind the first 200 bytes.
    text = lambda letters: ("".join(rng.choices("abcd", k=200)) + "".join(rng.choices(letters, k=300))).encode()
    labels = [i % 2 for i in range(200)]
    model = quality_model.train([text(("efgh", "ijkl")[y]) for y in labels], labels)
    score = model.scorer()
    assert all(score(text("ijkl")) > 0.5 > score(text("efgh")) for _ in range(20))
    word = text("efgh")
    assert quality_model.gram_hashes(word, 3).tolist() == [zlib.crc32(word[i:i + 3], 3) for i in range(len(word) - 2)]
