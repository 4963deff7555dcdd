"""The corpus operators against plain Python on small, odd rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchlake.llm import (
    exact_duplicates, language, mixing, near_duplicates, packing, quality, repeats, token_files, urls,
    warc,
)
from batchlake.llm.components import connected
from batchlake.llm.storage import stored
from batchlake.llm.tokens import TextEncoder, text_encoder
from batchlake.sources.workspace import fresh_folder

DOCS = "doc_id long, text string, source string, digest string, n long, _before long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def sentences(seed, count, words=40):
    """Made-up prose: near copies, copies, shared passages, odd blanks and repeats."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)] + ["Élan", "straße", "x y", "<|endoftext|>"]
    base = [rng.choice(vocabulary) for _ in range(words * 3)]
    texts = [None, "", " \n\t ", "one", "ONE", "a b", "a b", "For " * 60, "For " * 21]
    for _ in range(count):
        text = list(base) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in base]
        for _ in range(rng.choice([0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            text[20:20] = base[5:40]
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    rows = [(k, t, random.Random(k).choice(["a", "b", "Z", None]), "x", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return sentences(7, 60)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, texts, keep):
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(k)
    rows = exact_duplicates.exact_duplicates(docs, keep).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[lower(texts[r.doc_id])]
        keep_id = (min if keep == "smallest" else max)(group)
        assert (r.keep_id, r.group_size, r.kept) == (keep_id, len(group), keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()


def test_runs_merge_in_several_rounds(docs):
    digests = exact_duplicates.text_digests(docs.repartition(9)).checkpoint()
    merged = exact_duplicates.merge_runs(digests, fan_in=2)
    assert merged.agg(F.sum("copies")).first()[0] == docs.count()
    assert merged.count() == digests.select("digest").distinct().count()


def components(sets, linked):
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and linked(sets[a], sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize(("width", "percent", "limit", "rounds"),
                         [(5, 80, 10**6, 6), (4, 85, 400, 6), (4, 85, 400, 0)])
def test_near_duplicates(docs, texts, width, percent, limit, rounds):
    sets = {}
    for k, text in enumerate(texts):
        words = WORD.findall(lower(text))
        size = min(width, len(words))
        sets[k] = {tuple(words[i: i + size]) for i in range(len(words) - size + 1)} if words else set()
    want = components(sets, lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b))
    got = near_duplicates.near_duplicates(docs, width, percent, limit, rounds).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}


def test_a_chain_of_shared_phrases_is_no_large_cell(spark, monkeypatch):
    # Made-up words; each text shares its second half with the first half of the next one.
    rows = [(k, " ".join(f"w{i}" for i in range(25 * k, 25 * k + 52))) for k in range(40)]
    rows += [(100, rows[7][1] + " end")]
    monkeypatch.setattr(near_duplicates, "_split", lambda *_: pytest.fail("compares unlike texts"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, 3, 80, cell_shingles=200).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{k: k for k in range(40)}, 100: 7}


@pytest.mark.parametrize("percent", [60, 85])
def test_histograms_keep_every_link(percent):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    other = lambda: rng.integers(0, 1 << 63, rng.integers(0, 40), np.uint64)
    sets = [np.unique(np.concatenate([base[: rng.integers(20, 300)], other()])) for _ in range(80)]
    bins = np.frombuffer(b"".join(map(near_duplicates._histogram, sets)), np.uint8).reshape(-1, 128)
    children, parents = near_duplicates.near_in_region(np.array([len(s) for s in sets]), bins, percent)
    root = list(range(80))
    for child, parent in zip(children, parents, strict=True):
        root = [root[parent] if r == root[child] else r for r in root]
    for a in range(80):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                assert root[a] == root[b]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 400)], "a long, b long")
    roots = {r.node: r.root for r in connected(edges).collect()}
    assert roots == {**{k: 0 for k in range(1, 201)}, 500: 400}


def test_remove_repeats(docs, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        drop = set()
        for i in range(len(words) - 19):
            window = tuple(words[i: i + 20])
            if window in seen:
                drop.update(range(i, i + 20))
            seen.add(window)
        want[k] = (len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop))
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept_text).decode())
           for r in repeats.remove_repeats(docs).collect()}
    assert got == want and any(w[1] for w in want.values())


@pytest.mark.parametrize("vocabulary", [VOCABULARY, BYTES])
def test_word_by_word_ids_equal_whole_text_ids(vocabulary, texts):
    encoder, whole = TextEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    odd = ["a  b", " a\n\n b ", "a\t b  ", "it's  we'll", "e ́x", "1234 5", "  a", "a\n", "hello <|endoftext|> there",
           "a<|endoftext|>\nb <|startoftext|>", "a\u00a0 \u00a0  b\u3000 c\u2009\nd\n\u00a0e", "x\u0085  y",
           "é ñ\nü.a,1.5,b", "日本 語\n 。", "\nA\n\nB\r\nC\n", "ΑΣ. ΟΔΟΣ, Σ", "\x1c \x1f  a", ".,.a", "“a” ‘b’ …  c"]
    rng = random.Random(5)
    odd += ["".join(rng.choices(" \n\t.,'ab1é\u00a0\u2003Σ́<|", k=40)) for _ in range(300)]
    assert encoder.ids(odd) == [encoder.ids([text])[0] for text in odd]
    for text in [*odd, *texts]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids([text])[0], "<u4").tolist() == ids


def test_encoder_keeps_few_words_and_those_met_last():
    encoder, encoded = TextEncoder(VOCABULARY, limit=100), []
    encode = encoder._encode
    encoder._encode = lambda words: (encoded.extend(words), encode(words))[1]
    for k in range(50):
        encoder.ids(["a common " + " ".join(f"w{k}x{i}" for i in range(20))])
        assert len(encoder) + len(encoder.older) <= 150
    assert encoded.count(b" common") == 1 and len(encoded) == 2 + 50 * 20


def test_encoder_works_and_is_kept_where_the_package_is_missing(tmp_path):
    job = tmp_path / "job"
    job.write_bytes(cloudpickle.dumps(text_encoder))
    code = ("import sys, importlib.util; from pyspark import cloudpickle\n"
            "assert importlib.util.find_spec('batchlake') is None\n"
            "job, vocabulary = open(sys.argv[1], 'rb').read(), sys.argv[2]\n"
            "encoder = cloudpickle.loads(job)(vocabulary)\n"
            "assert cloudpickle.loads(job)(vocabulary) is encoder\n"
            "print(encoder.ids(['two words'])[0].hex())")
    out = subprocess.run([sys.executable, "-c", code, str(job), VOCABULARY], cwd=tmp_path, capture_output=True,
                         text=True, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
    assert out.stdout.strip() == TextEncoder(VOCABULARY).ids(["two words"])[0].hex(), out.stderr


def test_packing(docs, texts):
    limits = packing.Limits(tokens=64, pieces=5, attention=3000 + 64 * 64 // 2)
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.plan_packing({64: 1}, packing.Limits(64, 5, 100))
    limits = packing.Limits(tokens=64, pieces=5)
    encoder, sequences = TextEncoder(VOCABULARY), {}
    rows = packing.pack_documents(docs, VOCABULARY, limits).collect()
    for r in rows:
        ids = encoder.ids([texts[r.doc_id]])[0] + bytes(4)
        own = ids[4 * r.start: 4 * (r.start + r.length)]
        assert r.start == 64 * r.piece and len(own) == 4 * r.length and zlib.crc32(own) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(x) // 4 + 1 for x in encoder.ids(texts))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and len(pieces) <= 5


def test_curriculum_reaches_the_packed_sequences(spark):
    # Made-up corpus: two equal sources, of which the schedule decides which comes first.
    rows = [(k, k % 2, f"words of document {k} " * (1 + k // 2 % 40), k / 2000) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source int, text string, done double")

    def middle_of_first(early, late):
        time = mixing.training_time(F.col("done"), F.when(F.col("source") == 0, early).otherwise(late).cast("double"),
                                    F.when(F.col("source") == 0, late).otherwise(early).cast("double"))
        pieces = corpus_pipeline.pack(spark, stored(docs.orderBy(time), "mixed"), "").collect()
        assert sorted(r.position for r in pieces) == list(range(2000))
        last = max(r.sequence_id for r in pieces)
        assert max(abs(r.sequence_id / last - r.position / 2000) for r in pieces) < 0.2
        own = [r.sequence_id / last for r in pieces if r.doc_id % 2 == 0]
        return sum(own) / len(own)

    assert middle_of_first(9, 1) < 0.47 < 0.53 < middle_of_first(1, 9)


def test_near_copies_keep_other_texts_of_a_repeated_id(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (2, text + " more"), (2, "something else entirely, of several words"), (3, text + " yet more"),
            (None, text + " and more"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert left == set(rows) - {rows[3]}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plan_equals_placing_pieces_one_by_one(rule):
    rng, limits = random.Random(3), packing.Limits(100, 6, 4000 + 6000)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    full = np.array([limits.tokens, limits.pieces, limits.attention])
    weight, bins = np.array([1.0, 0.1, 0.1]) / full**2, []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length**2])
        fits = [(float(((((b - need) ** 2) if rule == "norm" else b * need) * weight).sum()), k)
                for k, b in enumerate(bins) if (b >= need).all()]
        if fits:
            bins[min(fits)[1]] -= need
        else:
            bins.append(full - need)
    counts = {n: lengths.count(n) for n in set(lengths)}
    steps = packing.plan_packing(counts, limits, rule)
    used = int(max(s[3] + -(-s[2] // s[4]) for s in steps))
    assert abs(used - len(bins)) <= 1 and sum(s[2] for s in steps) == len(lengths)


def test_token_files(spark, docs, texts):
    path = fresh_folder(spark, "token-test") + "/files"
    token_files.write_token_files(docs, BYTES, path, segment_ids=500)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32)
           for r in token_files.read_token_files(spark, path).collect()}
    encoder, at = TextEncoder(BYTES), 0
    for k, text in enumerate(texts):
        ids = encoder.ids([text])[0] + bytes(4)
        assert got[k] == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0, 5, 5, 900], list(range(0, 10**6, 997))])
def test_elias_fano(values):
    data = token_files.EliasFano.of(np.array(values, np.int64)).to_bytes()
    read, end = token_files.EliasFano.read(memoryview(data), 0)
    assert end == len(data) and read.all().tolist() == values
    assert [read.select(k) for k in range(len(values))] == values


def test_source_mix(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and r.taken == r.copies * r["size"]
        assert r.taken <= 2 * r["size"] and len(r.positions or []) == r.copies
        assert all(0 <= p <= 1 for p in r.positions or [])
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    weights = dict(zip(["Z", "a", "b", None], (3, 1, 2, 3), strict=True))
    targets, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in over} if over else share
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)
    places = [r.positions[0] for r in rows if r.positions]
    assert places == sorted(places)
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert mixed.count() == sum(r.copies for r in rows) and mixed.columns == docs.columns


def test_a_long_document_leaves_no_gap_in_its_source(spark):
    rows = [(300 * s + k, f"s{s:02}", "w " * (500 if k == 0 else k % 7 + 1))
            for s in range(12) for k in range(251)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs, weights=(1,), share=0.3, schedules=((1, 1),)).collect()
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert own[0].target < 500
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        at = 0
        for r in sorted((r for r in own if r.copies), key=lambda r: r.positions[0]):
            assert r.positions == [pytest.approx(at / r.target)]
            at += r["size"]


def test_missing_and_repeated_ids_lose_no_text(spark):
    rows = [(None, "only here"), (None, "and here"), (None, "Twice"), (None, "twice"), (1, "one"), (1, "other"),
            (2, "same"), (2, "same"), (None, "same"), (3, "one")]
    docs = spark.createDataFrame([(k, t, "a") for k, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    got = [(r.doc_id, r.text.lower()) for r in left.collect()]
    want = {(None, "only here"), (None, "and here"), (None, "twice"), (1, "one"), (1, "other"), (2, "same")}
    assert len(got) == len(want) and set(got) == want
    for table in (left, docs):
        mix = mixing.mix_sources(table)
        mixed = corpus_pipeline.mix_by_source(spark, table, "").collect()
        assert len(mixed) == sum(r.copies for r in mix.collect())
        assert {(r.doc_id, r.text) for r in mixed} == {(r.doc_id, r.text) for r in table.collect()}


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(random.Random(k).choices([f"word{i}" for i in range(500)], k=60)) + "." for k in range(60)]
    bad = [" ".join(f"{w}$$$" for w in text.split()) for text in good]
    texts = [*good, *bad, None, "", "short one", "a b c d e a b c d e x y\nq\nq\n \n"]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 3] + [(1, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    rows = {r.doc_id: r for r in quality.judge_quality(docs, model).collect()}
    assert [rows[k].kept for k in range(120)] == [True] * 60 + [False] * 60
    kept = docs.filter(quality.is_good(docs.text, model)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(60))
    assert not any(rows[k].kept for k in (120, 121, 122, 123)) and rows[120].n_words == 0
    last = rows[123]
    assert (last.n_words, last.word_chars, last.n_dup_lines, last.n_repeat_words) == (14, 14, 1, 10)
    assert rows[60].n_symbols == 180
    assert quality.judge_quality(docs, quality.train_quality(docs, labels.limit(0))).count() == len(texts)


def test_trees_keep_their_directions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 2))
    good = (rng.random(2000) < 0.5 + 0.4 * np.sin(6 * features[:, 0])).astype(float)
    model = quality.fit_trees(features, good, [-1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(model.score(line)) <= 1e-12).all() and np.ptp(model.score(line)) > 0.1


def test_url_filter(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.Example.NET/en/5?x=1"), (2, "https://a.net#top"), (3, "http://b.example.com/de/1"),
         (4, None), (5, "no scheme/path"), (6, "http://casino-win.example.com/slots"),
         (7, "http://library.example.com/en/books"), (8, "http://notexample.net/en/")],
        "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    model = urls.train_url_model(urls.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in urls.judge_urls(pages, rules, model).collect()}
    assert got[1] == ("www.example.net", "/en/5", "example.net/en/", "allow")
    assert got[2][:3] == ("a.net", "", None)
    assert got[3][2:] == ("example.com/de/", "block") and got[8][2:] == ("net/", "block")
    assert got[4][:3] == ("", "", None) and got[5][:3] == ("", "", None)
    assert got[6][3] == "block" and got[7][3] == "allow"


def test_url_filter_blocks_hosts_it_has_not_seen(spark):
    bad = ["casino-win", "cheap-pills", "adult-x", "spam-farm", "free-bets", "ads-track"]  # made up
    good = ["harbour-museum", "school-orchestra", "rowing-review"]
    table = urls.labelled_urls(spark)
    assert table.filter(F.col("url").rlike("|".join(bad + good))).isEmpty()
    pages = spark.createDataFrame([(name, f"http://{name}.example.com/en/512") for name in bad + good],
                                  "page_id string, url string")
    rows = urls.judge_urls(pages, {}, urls.train_url_model(table)).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(bad)


def test_archives(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
    html = [long, None, "", "short", "short", long, "y" * 100, long]
    links = ["http://b.example.com/2", "http://a.example.com/1\r\n", None, "x", "x", "http://a.example.com/1"]
    rows = [(k, (links * 2)[k], h) for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = fresh_folder(spark, "archive-test") + "/files"
    warc.write_archives(pages, path)
    got = warc.merge_index(warc.read_runs(spark, path)).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys) and len(got) == len(html)
    for r in got:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        copy = r.page_id in (5, 7)
        assert (r.record_type, r.refers_to) == (("revisit", 0) if copy else ("response", None))


def test_archives_keep_all_html_of_a_repeated_page_id(spark):
    html = [(1, "a" * 200), (2, "a" * 200), (2, "b" * 200), (2, "a" * 200), (3, "b" * 200)]
    pages = spark.createDataFrame([(k, "http://x.example.com/", h, "yesterday") for k, h in html],
                                  "page_id long, url string, html string, captured_at string")
    path = fresh_folder(spark, "archive-test") + "/files"
    warc.write_archives(pages, path)
    got = sorted((r.page_id, r.payload_digest[:4], r.record_type, r.refers_to)
                 for r in warc.read_runs(spark, path).collect())
    a, b = (hashlib.sha256(c * 200).hexdigest()[:4] for c in (b"a", b"b"))
    assert got == sorted([(1, a, "response", None), (2, a, "revisit", 1), (2, a, "revisit", 1),
                          (2, b, "response", None), (3, b, "revisit", 2)], key=lambda r: r[:3])


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7])
def test_loser_tree(count):
    rng = random.Random(count)
    runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(9))) for _ in range(count)]
    assert list(warc.merge_sorted(runs)) == sorted(x for run in runs for x in run)


def test_language(spark):
    words = {"aa": ["banana", "papaya", "cabana"], "ii": ["tipi", "miri", "kiwi"]}
    rows = [(k, lang, " ".join(random.Random(k).choices(words[lang], k=12)))
            for k, lang in enumerate(["aa", "ii"] * 20)]
    rows += [(90, "aa", None), (91, None, "12 34"), (92, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    prototypes = language.train_prototypes(docs, F.col("doc_id") < 20)
    got = {r.doc_id: r for r in language.identify_language(docs, prototypes).collect()}
    assert all(got[k].lang_pred == lang for k, lang, _ in rows[20:40])
    assert all((got[k].lang_pred, got[k].score) == ("und", 0) for k in (90, 91, 92))
    nothing = language.train_prototypes(docs, F.lit(False))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_empty_tables_give_no_rows(spark, none):
    path = fresh_folder(spark, "empty") + "/files"
    token_files.write_token_files(none, BYTES, path)
    results = [exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none),
               repeats.remove_repeats(none), packing.pack_documents(none, VOCABULARY),
               mixing.mix_sources(none), token_files.read_token_files(spark, path)]
    assert [r.count() for r in results] == [0] * len(results)
