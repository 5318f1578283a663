"""The corpus operators against brute-force versions on small made-up rows.

Names, credentials and licence lines below are invented for the tests.
"""

import base64
import gzip
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finpanel.llm import (archives, bpe, components, decontaminate, host_rules, interpolation, notices,
                          secrets, sharding, shingle_join)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, words string, host string"


def words(seed, n, size=400):
    r = random.Random(seed)
    return [f"w{r.randrange(size)}" for _ in range(n)]


def changed(text, every, seed):
    r = random.Random(seed)
    return [w if k % every else f"x{r.randrange(10**6)}" for k, w in enumerate(text)]


@pytest.fixture(scope="module")
def rows():
    base, other = words(1, 300), words(2, 200)
    texts = [base, base, changed(base, 60, 3), changed(base, 60, 4), words(5, 500) + other[:80] + words(6, 100),
             words(7, 90) + other[:80], words(8, 3), ["the"] * 200, words(9, 60), words(9, 60)]
    out = [(k, " ".join(t), "en", f"s{k % 2}", 1, None, "x", None) for k, t in enumerate(texts)]
    odd = [(20, None), (21, ""), (22, " \n\t "), (23, "é à b"), (None, "no id here"), (None, None), (3, out[3][1])]
    return out + [(i, t, None, None, None, "clash", None, "h") for i, t in odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_tokenizer_for_any_cut(docs, rows, empty):
    enc = bpe.Encoder(tokenizer())
    want = Counter()
    for r in rows:
        ids = enc.tokenizer.encode(r[1] or "", add_special_tokens=False).ids
        want[r[0], tuple(ids), enc.tokenizer.decode(ids, skip_special_tokens=False)] += 1
    got = bpe.encode(docs, tokenizer(), leaf_chars=100, decode=True).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == want
    assert bpe.encode(empty, tokenizer()).count() == 0


@pytest.mark.parametrize("letters", ["abc", "aé́ẹ ", "'restvm LD' ", "日本語한국", "0123 .,!-", "aaaa", "👍🏽a "])
def test_joined_leaves_of_unsplit_texts(letters):
    enc, r = bpe.Encoder(tokenizer()), random.Random(letters)
    for size in (60, 700, 2500):
        text = "".join("<|endoftext|>" if r.random() < 0.01 else r.choice(letters) for _ in range(size))
        leaves = bpe.halves(text, 50)
        joined = bpe.concatenate(enc, leaves, enc.ids([x.encode() for x in leaves]))
        assert joined.tolist() == enc.tokenizer.encode(text, add_special_tokens=False).ids


def test_contamination(spark, docs, rows, empty):
    items = [(1, " ".join(words(2, 200)[5:30])), (2, "W1 the, the"), (3, None), (4, "!!"), (5, "the"), (None, "unseen words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    want = Counter()
    for r in rows:
        text, hit, found = split(r[1]), set(), set()
        for item, t in items:
            own = split(t)
            for k in range(max(len(own) - 9, 1) if own else 0):
                w = own[k:k + 10]
                for at in range(len(text) - len(w) + 1):
                    if text[at:at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        found.add(str(item))
        want[r[0], len(text), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.contamination(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert decontaminate.contamination(docs, table.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, table).count() == 0


def test_near_copies(docs, rows, empty):
    sets = {}
    for r in rows:
        w = lowered(r[1]).split()
        sets.setdefault(r[0], {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = shingle_join.near_copies(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(sets[i]), group[i]) for i in group}
    assert group[3] == 0 and shingle_join.near_copies(empty).count() == 0


def test_pipeline_drops_copies_with_a_fifth_of_new_text(spark):
    text = words(11, 300)
    texts = [(1, " ".join(text)), (2, " ".join(text + words(12, 60))), (3, " ".join(text + words(13, 120)))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_near_copies_of_rows_without_an_id_of_their_own(spark):
    one, two, three = words(21, 300), words(22, 300), words(23, 300)
    rows = [(5, one), (5, two), (9, two + ["new"]), (None, three), (7, three + ["x"] * 9), (8, ["y"] * 9 + three), (6, one), (None, words(24, 90))]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.stays) for r in shingle_join.near_copies(df, 5, 80).collect())
    assert got == Counter([(5, 5, True), (5, 5, True), (9, 5, False), (6, 5, False), (None, 7, False), (7, 7, True), (8, 7, False), (None, None, True)])


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_part(percent):
    r = np.random.default_rng(4)
    for size in (1, 2, 5, 9, 17, 40, 90, 300, 2000):
        for _ in range(60):
            own = np.unique(r.integers(0, 1 << 63, size, np.uint64))
            common = own[r.permutation(len(own))[:r.integers(max(1, int(size * percent / 100)), size + 1)]]
            added = r.integers(0, 1 << 63, int(len(own) * r.random() * (100 - percent) / percent) + 1, np.uint64)
            other = np.unique(np.concatenate([common, added]))
            if 100 * len(common) >= percent * len(np.union1d(own, other)):
                assert np.intersect1d(shingle_join.parts(own, percent), shingle_join.parts(other, percent)).size


def pipeline_rows():
    """Made-up documents: good ones, one of a bad source, copies, a benchmark passage and a credential."""
    bench = " ".join(words(30, 12, 10**6))
    good = {k: " ".join(words(100 + k, 120, 3000)) for k in range(8)}
    rows = [(k, t) for k, t in good.items()]
    rows += [(1, good[0] + " more"), (3, " ".join(words(40, 120, 3000))), (3, "short"), (None, "short"), (None, good[5]), (2, good[2]),
             (40, good[4] + " " + bench), (20, " ".join(words(41, 100, 3000)) + " password = hunter22x"), (21, None), (22, "")]
    return bench, good, [(i, t, "en", "s", len(t or "")) for i, t in rows]


def test_pipeline_stages_judge_row_by_row(spark, tmp_path):
    bench, good, rows = pipeline_rows()
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    texts = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    want = texts(docs)
    for dropped, (_, stage) in zip([[(3, "short"), (None, "short"), (21, None), (22, "")],
                                    [(1, good[0] + " more"), (None, good[5]), (2, good[2]), (40, good[4] + " " + bench)], []], corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        want -= Counter(dropped)
        assert texts(docs) == want and docs.columns == schema.replace(",", "").split()[::2]
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path))
    assert "hunter22x" not in str(masked.collect()) and masked.count() == docs.count()
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert whole.count() == sum(want.values()) and "n_tokens" in whole.columns
    leak = spark.createDataFrame([(4, good[4] + " " + bench, "en", "s", 1), (4, good[4], "en", "s", 1)], schema)
    assert texts(corpus_pipeline.remove_benchmark_leaks(spark, leak, str(tmp_path))) == {(4, good[4]): 1}


def test_pipeline_of_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_components(spark):
    r = random.Random(1)
    edges = [(k, k + 1) for k in range(40)] + [(r.randrange(100, 200), r.randrange(100, 200)) for _ in range(60)]
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in group.items() if any(a != b and n in (a, b) for a, b in edges)}


def test_model_beats_single_tokens_on_held_out_texts(spark, empty):
    r = random.Random(2)
    follow = {k: [r.randrange(50) for _ in range(3)] for k in range(50)}
    texts = []
    for k in range(300):
        at, out = r.randrange(50), []
        for _ in range(80):
            at = r.choice(follow[at])
            out.append(f"T{at}")
        texts.append((k, " ".join(out)))
    got = interpolation.score(spark.createDataFrame(texts + [(None, None)], "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out and r.doc_id is not None]
    assert len(got) == 301 and len(held) > 10
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.5 * sum(r.n_tokens for r in held)
    assert all(math.isfinite(r.score) for r in got) and interpolation.score(empty).count() == 0


def test_shards(docs, rows, empty):
    tree = sharding.regular_tree(24)
    got = sharding.place(docs, tree, sharding.with_new_region(tree, 24)).collect()
    assert len(got) == len(rows) and {r.grown_shard for r in got if r.grown_shard != r.shard} <= {24}
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.place(empty, tree, tree).count() == 0


def test_host_rules(spark, docs, rows, empty):
    got = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    assert got[7].n_repeat_words == 200 and not got[7].kept and got[0].kept and not got[20].kept
    bad = [(k, "too short", "bad.example") for k in range(400)] + [(999, " ".join(words(1, 300)), "bad.example")]
    good = [(1000 + k, " ".join(words(k, 60)), f"good{k % 9}.example") for k in range(400)]
    judged = host_rules.judge(spark.createDataFrame(bad + good, "doc_id long, text string, source string"))
    assert {r.doc_id for r in judged.filter("kept").collect()} == {g[0] for g in good}
    assert host_rules.judge(empty).count() == 0


def test_notices(spark, empty):
    texts = [(1, "GNU General Public License, or the MIT License"), (2, "Permission is hereby granted, fre of charge, to any persn"
             " obtaining a copy"), (3, "a permission to copy"), (4, None)]
    got = {r.doc_id: r for r in notices.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {(n.label, n.first_word) for n in got[1].notices if n.errors < 0} == {("gpl", 0), ("mit", 6)}
    assert [(n.label, n.first_word, n.errors) for n in got[2].notices] == [("mit", 0, 2)]
    assert not got[3].notices and not got[4].notices and notices.find_notices(empty).count() == 0


@pytest.mark.parametrize("text", ["submit license", "permit license", "we limit license fees", "omit licenses"])
def test_words_that_end_like_a_notice_are_none(text):
    assert notices.scan(text.encode())[1] == []


def test_notices_with_errors_and_in_long_texts():
    assert [x[:4] for x in notices.scan(b"under the mti-license, mit licence")[1]] == [("mit", 4, 2, 1)]
    start = time.monotonic()
    n, found = notices.scan(b"mit license " * 100_000)
    assert n == 200_000 and {x[1] for x in found if x[3] < 0} == set(range(0, n, 2))
    assert time.monotonic() - start < 20


def test_secrets_in_nested_encodings(spark, empty):
    plain = "password = madeup-value-1"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    layers = [plain, base64.b64encode(plain.encode()).decode(), packed, base64.b64encode(packed.encode()).decode(),
              "".join(f"%{ord(c):02x}" for c in plain), "".join(f"\\u{ord(c):04x}" for c in plain)]
    texts = [(k, f"é {x} end") for k, x in enumerate(layers)] + [(9, None), (10, "token: abc")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.encoded) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert got[0] == [("assign", 2, 2 + len(plain), False)] and got[9] == got[10] == []
    for k in range(1, 6):
        assert got[k][0][:2] == ("assign", 2) and got[k][0][3] and abs(got[k][0][2] - 2 - len(layers[k])) <= 2
    clean = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert clean[0] == "é [secret] end" and clean[9] is None and clean[10] == "token: abc"
    assert secrets.find_secrets(empty).count() == 0


def test_secrets_with_white_space_between_escaped_key_and_value():
    # The credentials are made up for the test.
    for text in (r"é {\u0022password\u0022: \u0022hunter22x\u0022}", "é {%22password%22: %22hunter22x%22}",
                 r"é {%22password\u0022: %2522hunter22x%22}"):
        assert secrets.find_spans(text) == ([], [("assign", text.index("password"), text.index("22x") + 3)])
        assert "hunter" not in secrets.masked(text, "[secret]")


def test_secrets_in_wrapped_base64():
    # The credentials are made up for the test.
    r = random.Random(7)
    noise = " ".join(f"{r.getrandbits(60):x}"[:9] for _ in range(60))
    plain = "x" * 50 + " password = madeup-value-1 " + "y " * 40
    packed = gzip.compress(f"{noise} password = madeup-value-1".encode())
    for data in (plain.encode(), packed, gzip.compress(noise.encode()) + packed):
        block = base64.encodebytes(data).decode().strip()
        for text in (block, block.replace("\n", "\r\n  "), block.replace("\n", "\n> ")):
            for before, after in (("", ""), ("é body: ", "\nThanks"), ("attachment-of-the-mail\n", "\n\nThank you")):
                plain_spans, found = secrets.find_spans(before + text + after)
                assert not plain_spans and {kind for kind, _, _ in found} == {"assign"}
                assert min(a for _, a, _ in found) <= len(before) and max(b for _, _, b in found) >= len(before + text)
    for start in ("HKEY", "80"):
        text = base64.b64encode(f"{start} password=madeup-value-1".encode()).decode()
        assert secrets.find_spans(text)[1] == [("assign", 0, len(text))]


def test_secrets_search_holds_one_layer_at_a_time():
    # The password is made up for the test.
    packed = base64.b64encode(gzip.compress(b"a b " * (6 << 20) + b"password: hunter22x")).decode()
    long = "%41 " + "lorem ip " * 200_000 + "password%3A hunter22x"
    tracemalloc.start()
    try:
        assert secrets.find_spans(packed)[1] == [("assign", 0, len(packed))]
        assert secrets.find_spans(long)[1] == [("assign", len(long) - 21, len(long))]
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


def test_archives_of_both_versions(spark, tmp_path):
    page = "HTTP/1.1 200 OK\r\nX-Page-Id: {}\r\n\r\n{}"
    one = "1 0 Made\nURL IP-address Archive-date Content-type Archive-length\n"
    two = "2 0 Made\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    folder = tmp_path / "arc"
    folder.mkdir()
    for name, head, extra, pages in (("a.arc", one, "", [(2, "same é"), (3, "")]), ("b.arc.gz", two, " 200 - - 0 b.arc", [(1, "same é"), (4, "x\n\nWARC/1.0\r\n")])):
        body = f"filedesc://{name} 0.0.0.0 20240102030405 text/plain {len(head)}\n{head}\n".encode()
        for number, text in pages:
            block = page.format(number, text).encode()
            body += f"http://example.com/{number} 192.0.2.1 20240102030405 text/html{extra} {len(block)}\n".encode() + block + b"\n"
        (folder / name).write_bytes(gzip.compress(body) if name.endswith("gz") else body)
    archives.convert(spark, str(folder), str(tmp_path / "warc"), order=archives.http_field("X-Page-Id").cast("long"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).withColumn("page", archives.http_field("X-Page-Id")).collect()
    by = {r.page: r for r in got if r.page}
    assert sorted(r.type for r in got) == ["response", "response", "response", "revisit", "warcinfo", "warcinfo"]
    assert by["2"].refers_to == by["1"].record_id and by["2"].payload_bytes == 7 and by["2"].payload_digest == by["1"].payload_digest
    assert by["4"].payload == b"x\n\nWARC/1.0\r\n" and by["3"].payload == b"" and by["1"].date == "2024-01-02T03:04:05Z"


def test_removing_documents_leaves_the_others_where_they_are(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text").repartition(8)
    docs = docs.withColumn("at", F.spark_partition_id()).localCheckpoint()
    rows = docs.filter("doc_id % 40 = 0").select("doc_id", F.xxhash64("text").alias("text_hash"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.without(docs, rows).withColumn("now", F.spark_partition_id()).collect()
        gone = corpus_pipeline.without(docs, rows, "left_semi").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.doc_id for r in kept} == {i for i in range(4000) if i % 40} and len(kept) == 3900
    assert {r.doc_id for r in gone} == set(range(0, 4000, 40)) and len(gone) == 100
    assert sum(r["at"] == r["now"] for r in kept) > 3800


def test_a_tile_of_near_copies_returns_no_more_links_than_documents():
    text = words(31, 200)
    texts = [" ".join(text[:k] + ["new"] + text[k:]).encode() for k in range(100)] + [" ".join(words(32, 200)).encode()]
    n = len(texts)
    tile = {"id": np.arange(n), "component": np.arange(n), "side": np.full(n, 2), "text": np.array(texts, object)}
    links = shingle_join.tile_links(tile, 4, 85)
    assert len(links) == 99 and {x for link in links for x in link} == set(range(100))
