"""Importance resampling against a full sort. All rows are made up for the test."""

import random
import re
import zlib
from collections import Counter
from itertools import chain

import pytest

from finpanel.llm import resampling
from finpanel.llm.resampling import Draw

SCHEMA = "doc_id long, text string, id string, score string, row long"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, draw):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in range(1, draw.run_words + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % draw.buckets for r in runs]


def plain_draw(rows, target, draw):
    docs = [features(r[1], draw) for r in rows]
    counts = [Counter(chain.from_iterable(f for _, f in part)) for part in (docs, [features(t, draw) for t in target])]
    gain = resampling.gains(*(resampling.np.array([c[k] for k in range(draw.buckets)]) for c in counts)).tolist()
    out = []
    for r, (n, found) in zip(rows, docs):
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        out.append((r[0], n, len(found), weight, weight + resampling.noise(r[0], draw.seed)))
    able = sorted((r for r in out if r[1] >= draw.min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    drawn = able[:draw.percent * len(able) // 100]
    left = Counter(out) - Counter(drawn)
    return Counter((*r, k + 1) for k, r in enumerate(drawn)) + Counter({(*r, None): n for r, n in left.items()})


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    texts = [" ".join(r.choice(["alpha", "Beta", "été", "x1", "the", "of"]) for _ in range(r.randrange(1, 60))) for _ in range(400)]
    out = [(k, t, "clash", None, 1) for k, t in enumerate(texts)]
    return out + [(500, None, None, None, None), (501, "", None, None, None), (502, "-- ?!", None, None, None),
                  (None, texts[0] * 3, None, None, None)] + [(7, "alpha beta " * 30, None, None, None)] * 40


@pytest.mark.parametrize("draw", [Draw(), Draw(percent=50, min_words=0, run_words=2, buckets=64), Draw(percent=100), Draw(percent=0)])
def test_draw_equals_a_full_sort(spark, rows, draw):
    target = ["alpha beta alpha", None, "x1"]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), draw).collect()
    assert Counter(map(tuple, got)) == plain_draw(rows, target, draw)


def test_kth_key_among_many_ties(spark):
    df = spark.range(3000).selectExpr("struct(id % 3 as score, cast(null as long) as id, id as row) as key", "id as row").cache()
    want = sorted((k % 3, k) for k in range(3000))
    for k in (1, 2, 1000, 1001, 2999, 3000):
        key = resampling.kth_key(df, k)
        assert (key["score"], key["row"]) == want[k - 1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty).count() == 0
