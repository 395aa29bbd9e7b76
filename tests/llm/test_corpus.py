"""Corpus operators against brute force and round trips, on small rows made up here."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tidepool.llm import jaccard, language_model, mixing, passages, vectors
from tidepool.llm.components import components
from tidepool.llm.content_sort import dedupe_exact
from tidepool.llm.jaccard import drop_similar, similar_documents
from tidepool.llm.language_model import drop_noise, judged_documents
from tidepool.llm.line_dedup import dedupe_lines, patience_matches
from tidepool.llm.mixing import capped_targets, mix_documents, mixed_sizes, route
from tidepool.llm.notices import license_labels, scan_text, Notice
from tidepool.llm.packing import balance, pack_documents, packed_pieces
from tidepool.llm.vectors import dedupe_vectors
from tidepool.llm.weighted_tree import place_documents, shard_tree, with_shard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _size int, label string"
WORDS = ["stone", "river", "Cloud", "été", "anvil", "lamp", "quiet", "orchard", "9", "tin,", "ha", "ha"]


def made_up_texts():
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "\n"]) for _ in range(rng.randint(1, 160)))
             for _ in range(60)]
    passage = " ".join(rng.choice(WORDS) for _ in range(70))
    for i in range(0, 60, 4):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[i + 1] + "\n" + passage + "\n" + texts[i + 2][:90])
    return texts + [texts[3]] * 25 + [None, "", "  \n", "x", "word " * 4000, texts[5] + "  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], None, 1, "x")
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [(None, "no id", "en", "a", 5, None, None)], SCHEMA).repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for job in (place_documents, dedupe_exact, license_labels, packed_pieces, mixed_sizes, dedupe_lines,
                similar_documents, passages.repeats_summary, lambda d: drop_noise(d, labels)):
        assert job(none).count() == 0
    assert dedupe_vectors(embeddings).count() == 0


def test_filters_keep_columns_of_any_name(spark, docs):
    clashing = ["_doc", "_removed", "_kept", "_pattern", "_all", "_copy", "_lang", "_perplexity", "others", "size"]
    wide = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in clashing})
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    for job in (dedupe_lines, drop_similar, mix_documents, lambda d: drop_noise(d, labels)):
        left = job(wide)
        assert left.columns == wide.columns
        rows = left.filter("doc_id is not null").collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in clashing)


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    """From nulls, empty texts and repeated rows to packed pieces; and from no rows at all."""
    import corpus_pipeline
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    for name, rows in (("odd", docs.union(docs.filter("doc_id < 9"))), ("none", docs.limit(0))):
        rows.drop("_size", "label").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(pieces) == (name == "odd")
        assert {p["doc_id"] for p in pieces} <= {r["doc_id"] for r in docs.collect()}


def test_shards_and_slots(docs, spark):
    rows = place_documents(docs).collect()
    assert len(rows) == docs.count()
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert all(r["grown_shard"] in (r["shard"], 40) for r in rows)
    keys = with_shard(spark.range(40_000), "id", shard_tree(40)).groupBy("shard").count().collect()
    assert len(keys) == 40 and all(850 < r["count"] < 1150 for r in keys)


def test_exact_copies(docs):
    texts, groups = {r["doc_id"]: r["text"] or "" for r in docs.collect()}, defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append(i)
    got = by_id(dedupe_exact(docs))
    for norm, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i if i is not None else -1))
        for i in ids:
            assert tuple(got[i])[1:] == (keep, len(ids), i == keep, hashlib.sha256(norm.encode()).hexdigest())


def test_passages_are_removed_to_the_byte(docs, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4000)
    seen, got = {}, by_id(passages.repeats_summary(docs))
    for r in sorted((r for r in docs.collect() if r["doc_id"] is not None), key=lambda r: r["doc_id"]):
        text, gone = (r["text"] or "").encode(), set()
        for s in range(len(text) - 49):
            if seen.setdefault(text[s:s + 50], r["doc_id"]) < r["doc_id"]:
                gone.update(range(s, s + 50))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(got[r["doc_id"]])[1:] == (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert got[None]["n_removed"] == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, n, percent):
    sets = {r["doc_id"]: shingles(r["text"], n) for r in docs.collect() if r["doc_id"] is not None}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = by_id(similar_documents(docs, n, percent))
    assert {i: (got[i]["n_shingles"], got[i]["component_id"]) for i in sets} == {
        i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_a_signature_in_common(percent):
    rng, shared_by_unlike = np.random.default_rng(5), 0
    for size in [*range(1, 60), *range(60, 900, 7)]:
        pool = rng.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
        union = size * 100 // percent
        changed = rng.integers(0, union - size + 1)  # the rest of the union belongs to the other set
        sets = [np.unique(pool[:size + changed]), np.unique(np.concatenate([pool[:size], pool[size + changed:union]])),
                np.unique(np.concatenate([pool[:size // 10], pool[union:]]))]
        a, b, c = (set(jaccard.signatures(s, Fraction(percent, 100)).tolist()) for s in sets)
        assert a & b
        shared_by_unlike += bool(size > 50 and a & c)
    assert shared_by_unlike < 10


def test_chance_hits_do_not_multiply_texts(spark, monkeypatch):
    """Unlike texts chained by single common phrases, and near copies that fill several blocks."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 16)
    compared, apply = [], GroupedData.applyInArrow

    def counted(groups, *args):
        compared.append(groups._df.count())
        return apply(groups, *args)

    rng = random.Random(6)
    phrases = [" ".join(f"p{i}w{k}" for k in range(40)) for i in range(301)]
    texts = [" ".join([phrases[i], *(f"t{i}w{k}" for k in range(20)), phrases[i + 1]]) for i in range(300)]
    base = [f"base{k}" for k in range(200)]
    for i in range(200):
        words = list(base)
        words[rng.randrange(200)] = f"new{i}"
        texts.append(" ".join(words))
    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    got = by_id(similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all(got[i]["component_id"] == min(i, 300) for i in range(500))
    assert sum(compared) <= 3 * len(texts)


def test_links_between_filled_blocks_are_found(spark, monkeypatch):
    """Each text differs from the next in a few words, so that only neighbours are similar."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 8)
    words, texts = [f"w{k}" for k in range(300)], []
    for i in range(90):
        words[3 * i:3 * i + 3] = [f"n{i}", f"m{i}", f"o{i}"]
        texts.append(" ".join(words))
    texts += [" ".join([*words[:299], f"end{i}"]) for i in range(40)]
    got = by_id(similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 96))
    assert {r["component_id"] for r in got.values()} == {0}


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:5]])
    table = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([rows, rows]))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, table[0][1], None), (903, [float("nan")] * 16, 1),
           (904, [], 1), (905, [None] * 16, 1)]
    got = {r["vec_id"]: r for r in dedupe_vectors(spark.createDataFrame(
        table + odd, "vec_id long, embedding array<double>, label int")).collect()}
    for i, v, label in table:
        near = [j for j, w, other in table if j != i and other == label
                and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98 - 1e-12]
        assert got[i]["n_links"] == len(near)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, _, _ in odd)


@pytest.mark.parametrize("block", [4096, 300])
def test_every_link_of_a_dense_group_counts(spark, monkeypatch, block):
    """Far more nearly equal vectors than a window holds, beside a chain whose ends are not linked."""
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(8)
    dense = rng.standard_normal(24) + 0.14 * rng.standard_normal((1500, 24))
    angles = np.arange(30) * 0.15
    chain = np.stack([np.cos(angles), np.sin(angles), *np.zeros((22, 30))], axis=1)
    every = np.concatenate([dense, chain, dense[:3]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    root = np.arange(len(every))
    for _ in range(len(chain)):
        root = np.minimum(root, np.where(linked, root, len(every)).min(axis=1))
    assert 0.2 < linked[:1500, :1500].mean() < 0.99
    df = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in enumerate(every)],
                               "vec_id long, embedding array<double>, label int").repartition(6)
    got = sorted(vectors.dedupe_vectors(df).collect())
    assert [r["n_links"] for r in got] == linked.sum(axis=1).tolist()
    assert [r["component_id"] for r in got] == root.tolist()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(300, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}


def test_packing_is_lossless_and_tight(docs):
    import tokenizers
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = docs.union(docs.limit(1).selectExpr("1000L", "'a<|endoftext|>b'", *docs.columns[2:]))
    pieces = pack_documents(docs).collect()
    for r in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        want = [*exact.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    one = packed_pieces(docs).filter("doc_id = 3").first()
    assert one["ids_crc32"] == zlib.crc32(next(p["ids"] for p in pieces if p["doc_id"] == 3))


def test_packing_balances_cost():
    lengths = np.array([1500, 1400, 600, 500, 300, 200, 5000, 90])
    load = Counter()
    for _, _, length, sequence, _ in balance(lengths, 2048):
        load[sequence] += length
    assert sum(load.values()) == lengths.sum() and len(load) == -(-int(lengths.sum()) // 2048)


def test_mix_meets_its_targets(docs):
    rows = mixed_sizes(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixed_sizes(docs).collect()), key=str)
    for target in {r["target"] for r in rows}:
        taken = sum(r["taken"] for r in rows if r["target"] == target)
        assert abs(taken - target) <= 0.05 * target


def test_any_source_name_gets_its_share(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_PATTERNS", 3)
    names = ["a\x1fb", "a", "b", "", "\x1f", None]
    rows = [(i, "w " * 10, names[i % 6]) for i in range(600)]
    got = mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sums = defaultdict(int)
    for r in got:
        sums[names[r["doc_id"] % 6]] += r["taken"]
    targets = {names[r["doc_id"] % 6]: r["target"] for r in got}
    assert len(got) == 600 and all(t > 0 and abs(sums[name] - t) <= 10 for name, t in targets.items())


def test_flow_routes_shared_documents_and_repeats_last():
    # The shared pattern serves whichever source cannot fill its quota alone.
    assert sum(route([([0], 10), ([0, 1], 10), ([1], 2)], [10, 12])) == pytest.approx(22)
    assert route([([0], 10), ([0, 1], 10), ([1], 2)], [10, 12]) == pytest.approx([10, 10, 2])
    assert route([([0], 10)], [35]) == pytest.approx([20])
    assert capped_targets([10, 100], [5, 1], 100) == [20, 80]


def test_notices_with_and_without_errors():
    notices = [Notice.of("under the mit license", "mit", 10), Notice.of("apache license version 2", "apache-2", 10)]
    for text, found in (("Released Under the MIT-License!", [("mit", 1, 0)]),
                        ("used undr the mit licence.", [("mit", 1, 2)]),
                        ("Apache License, Version 1", []), ("under the bsd license", []), (None, []),
                        ("under the mpl license", []), ("under the bit license", []), ("under the mits license", []),
                        ("under the mit 1icense", [("mit", 0, 1)]), ("under the mit licénse", [("mit", 0, 1)]),
                        ("apache licence version 22", []), ("apache licence, version 2", [("apache-2", 0, 1)]),
                        ("apache license\nversion 2.0 apache license version 2", [("apache-2", 0, 0), ("apache-2", 5, 0)])):
        got = scan_text(text, notices)[1]
        assert [(m["label"], m["first_word"], m["edits"]) for m in got] == found


def test_notices_of_a_very_long_text():
    """Exact and inexact places by the hundred thousand take seconds."""
    notices = [Notice.of("under the mit license", "mit", 10)]
    began = time.process_time()
    n, found = scan_text("under the mit license or under the mit licence, " * 80_000, notices)
    assert (n, len(found)) == (720_000, 160_000) and {m["edits"] for m in found} == {0, 1}
    assert [m["first_word"] for m in found[:4]] == [0, 5, 9, 14] and time.process_time() - began < 60


def test_patience_alignment():
    assert patience_matches([1, 2, 3, 4, 9], [7, 2, 3, 8, 4]) == [(1, 1), (2, 2), (3, 4)]
    assert patience_matches([], [1]) == []


def test_later_document_loses_the_common_block(spark):
    shared = "the first of two shared lines here\nand the second of the two lines"
    rows = [(1, "an opening line of the earlier text\n" + shared), (2, "short\n" + shared + "\nits own ending line, not shared"),
            (3, shared), (4, None), (5, "")]
    got = by_id(dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[2]["text"] == "short\nits own ending line, not shared"
    assert got[1]["text"] == rows[0][1] and 3 not in got and {4, 5} <= set(got)


def left_of(spark, *texts):
    """The texts after line deduplication; None for those that went."""
    got = by_id(dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    return [got[i]["text"] if i in got else None for i in range(len(texts))]


def test_blocks_of_short_lines_and_scripts_without_spaces(spark):
    verse = "\n".join(f"verse {i} goes on" for i in range(20))
    assert left_of(spark, "one\n" + verse, "two\n" + verse + "\nend") == ["one\n" + verse, "two\nend"]
    for line in ("今天的天气非常好我们去公园", "a\tb\tc\td\te"):
        assert left_of(spark, "one\n" + line, "two\n" + line) == ["one\n" + line, "two"]
    assert left_of(spark, "one\nonly four words here", "two\nonly four words here")[1] == "two\nonly four words here"


def test_random_lines_against_brute_force(spark):
    """Every stretch of lines with five words or more that an earlier document has goes, and nothing else."""
    rng = random.Random(12)
    lines = ["", " ", "one", "two words", "three words here", "été à la mer", "今天的天气非常好", "五个词吗",
             "a line of five words", "b line of six words here", "c\td\xa0e f g"]
    texts = ["\n".join(rng.choice(lines) + rng.choice(["", "", "!"]) for _ in range(rng.randint(1, 14))) for _ in range(150)]
    han = r"[\u4e00-\u9fff]"
    sizes = {x: len(re.findall(rf"{han}{{1,2}}|[^\s\u4e00-\u9fff]+", x)) for t in texts for x in t.split("\n")}
    first, want = {}, []
    for doc, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sizes[own[i]] and sum(sizes[x] for x in own[i:j]) >= 5 and first.setdefault(tuple(own[i:j]), doc) < doc:
                    gone.update(range(i, j))
        left = "\n".join(x for i, x in enumerate(own) if i not in gone)
        want.append(left if left.strip() or not gone else None)
    assert left_of(spark, *texts) == want


def test_repeated_and_moved_passages_go(spark):
    p, q = "a passage of six words here", "another passage of six words there"
    assert left_of(spark, f"A\n{p}\nB", f"X\n{p}\nY\n{p}\nZ") == [f"A\n{p}\nB", "X\nY\nZ"]
    assert left_of(spark, f"A\n{p}\n{q}", f"X\n{q}\nY\n{p}\nZ")[1] == "X\nY\nZ"


def test_a_common_line_goes_by_the_same_rule_as_a_rare_one(spark):
    p, q = "a passage of six words here", "another passage of six words there"
    pair = [f"A\n{p}\nB\n{q}", f"X\n{q}\nY\n{p}\nZ"]
    few = left_of(spark, *pair)
    many = left_of(spark, *pair, *[f"{i}\n{p}\n{q}" for i in range(1000)])
    assert many[:2] == few == [pair[0], "X\nY\nZ"]
    assert many[2:] == [str(i) for i in range(1000)]


def plain_perplexity(text, trusted, order=4):
    """Interpolated modified Kneser-Ney over characters, by the book."""
    counts = {order: Counter(t[i:i + order] for t in trusted for i in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])

    def discounts(k):
        n = [sum(c == i for c in counts[k].values()) for i in range(1, 5)]
        if not n[0] or not n[1]:
            return [0.5] * 3
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0), i + 1) if n[i] else 0.5 for i in range(3)]
    off = {k: discounts(k) for k in counts}

    def p(gram):
        k = len(gram)
        if not k:
            return 1 / 65536
        after = [c for g, c in counts[k].items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        own = counts[k][gram]
        seen = own - off[k][min(own, 3) - 1] if own else 0
        return (seen + sum(off[k][min(c, 3) - 1] for c in after) * p(gram[1:])) / sum(after)
    logs = [np.log(p(text[i:i + order])) for i in range(len(text) - order + 1)]
    return np.exp(-np.mean(logs)) if logs else None


def test_perplexities_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 60)
    rng = random.Random(2)
    texts = ["".join(rng.choice("aab cdé мир天气\uffff") for _ in range(rng.randint(0, 60))) for _ in range(40)]
    df = spark.createDataFrame([*enumerate(texts), (40, None), (3, texts[3])], "doc_id long, text string").repartition(3)
    got = language_model.perplexities(df, df.filter("doc_id < 15")).collect()
    assert sorted(r["doc_id"] for r in got) == sorted([*range(41), 3])
    for r in got:
        want = plain_perplexity((texts + [""])[r["doc_id"]], [*texts[:15], texts[3]])
        assert r["perplexity"] == (want and pytest.approx(want))


def test_scrambled_text_of_any_script_goes(spark):
    """Made-up sentences in three scripts, and the same ones with their characters in random order."""
    rng = random.Random(5)
    words = {"ru": "река камень облако тихий сад лампа вечер дорога".split(), "en": "river stone cloud quiet garden lamp".split(),
             "zh": ["今天的", "天气", "非常好", "我们去", "公园里", "散步", "河边", "石头"]}
    rows = []
    for lang, some in words.items():
        for i in range(300):
            text = ("" if lang == "zh" else " ").join(rng.choice(some) for _ in range(60))
            rows.append((len(rows), "".join(rng.sample(text, len(text))) if i % 10 == 0 else text, lang, i % 10 == 0))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, scrambled boolean")
    left = drop_noise(df, df.filter("not scrambled and doc_id % 2 = 1").selectExpr("doc_id", "1 quality", "0 toxic"))
    assert {r["doc_id"] for r in left.collect()} == {r[0] for r in rows if not r[3]}


def test_noise_is_told_from_prose(spark, data_root):
    """Held-out accuracy: trained on even documents, measured on odd ones."""
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    kept = judged_documents(docs, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    share = {r["quality"]: r["kept"] for r in kept.filter("toxic = 0").groupBy("quality").agg(
        F.avg(F.col("_kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.3
