"""A bigram language model with deleted interpolation, trained and applied on whole corpora.

The probability of a token is a mixture of its relative frequency after the token before it, its
relative frequency overall, and a uniform share for tokens never seen. The mixture depends on how
often the context was seen: contexts fall into buckets by the logarithm of their count, and each
bucket's weights come from expectation maximisation on a part of the training documents whose own
counts are taken off first.

Counting and scoring both need, for millions of different tokens and pairs, the corpus count of
each. Documents are therefore packed into chunks of about CHUNK_TOKENS tokens. A chunk sends every
distinct key it has once, in blocks by key range, and gets the corpus count of each back in
the same order. A frequent word is one key per chunk however often it occurs. Documents that set the
weights have chunks of their own, so that learning the weights moves only those.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.batches import MIX, distinct, small_batches, utf8, word_hashes, written

CHUNK_TOKENS = 1_000_000
RANGE_TOKENS = 2_000_000
END, START = np.uint64(0x51ED270B7F3C2A1D), np.uint64(0x2545F4914F6CDD1C)
TOKENS, PAIRS = 0, 1
FOLDS = 10
ROUNDS = 12
MOST_BUCKETS = 64


def small(values: np.ndarray) -> bytes:
    """Whole numbers of 0 and more, compressed by the place of their bytes: the upper ones are mostly zeros."""
    return zlib.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def large(data: bytes, kind: type = np.int64) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def chunks(docs: DataFrame) -> DataFrame:
    """Documents packed as hashed tokens: a chunk's distinct hashes, and each token's place among them."""
    kind = docs.schema["id"].dataType.simpleString()

    def packed(rows: list[tuple[pa.Array, list[int], list[np.ndarray]]]) -> pa.RecordBatch:
        tokens = [t for _, _, part in rows for t in part]
        known, places = np.unique(np.concatenate(tokens), return_inverse=True)
        ids = pa.concat_arrays([r[0] for r in rows])
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
            "dev": [rows[0][1][0] == 1],
            "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "folds": pa.array([[f for r in rows for f in r[1]]], pa.list_(pa.int32())),
            "lengths": pa.array([list(map(len, tokens))], pa.list_(pa.int64())),
            "distinct": pa.array([known.tobytes()], pa.binary()),
            "places": pa.array([small(places)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = ([], []), [0, 0]
        for batch in small_batches(batches, "text"):
            dev = pc.equal(batch["fold"], 1)
            for k, b in enumerate((batch.filter(pc.invert(dev)), batch.filter(dev))):
                if not b.num_rows:
                    continue
                tokens = [np.append(word_hashes(raw), END) for raw in utf8(b["text"])]
                rows[k].append((b["id"], b["fold"].to_pylist(), tokens))
                size[k] += sum(map(len, tokens))
                if size[k] >= CHUNK_TOKENS:
                    yield packed(rows[k])
                    rows[k].clear()
                    size[k] = 0
        yield from map(packed, filter(None, rows))

    return docs.mapInArrow(run, f"chunk long, dev boolean, ids array<{kind}>, folds array<int>, lengths array<long>, "
                                "distinct binary, places binary")


class Chunk:
    """Tokens of a chunk as places in ``distinct``, and ``pairs``, each one's hash with the token before."""

    def __init__(self, row):
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.folds = np.repeat(np.asarray(row["folds"], np.int8), self.lengths)
        self.distinct = np.frombuffer(row["distinct"], np.uint64)
        self.places = large(row["places"])
        tokens = self.distinct[self.places]
        before = np.roll(tokens, 1)
        before[self.starts] = START
        self.pairs = (before * MIX) ^ tokens
        self.pairs = (self.pairs ^ (self.pairs >> np.uint64(31))) * MIX

    def keys(self) -> list[np.ndarray]:
        """Sorted distinct hashes of the tokens and of the pairs."""
        return [self.distinct, distinct(self.pairs)]

    def counts(self, pairs: np.ndarray, keep: np.ndarray) -> list[np.ndarray]:
        """How often the kept tokens have each of the keys."""
        own = np.sort(self.pairs[keep])
        return [np.bincount(self.places[keep], minlength=len(self.distinct)),
                np.searchsorted(own, pairs, "right") - np.searchsorted(own, pairs, "left")]

    def looked_up(self, counts: dict[int, np.ndarray], texts: int) -> np.ndarray:
        """Rows of corpus counts for the tokens: the pair, the token before, the token.

        ``texts`` counts for the start of a text, which comes before its first token.
        """
        token = counts[TOKENS][self.places]
        context = np.roll(token, 1)
        context[self.starts] = texts
        pair = counts[PAIRS][np.unique(self.pairs, return_inverse=True)[1]]
        return np.column_stack([pair, context, token])


def corpus_counts(packed: DataFrame, ranges: int) -> DataFrame:
    """For each chunk, kind of key and key range, the training counts of its keys.

    Chunks of the development part get the counts in that part as well, in ``dev``. Sorted keys travel as
    differences, which are smaller.
    ``words`` is the number of distinct tokens of the range in training, given once per range.
    """
    cuts = np.array([k * ((1 << 64) // ranges) for k in range(1, ranges)], np.uint64)

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                c = Chunk(row)
                keys = c.keys()
                train = c.counts(keys[PAIRS], c.folds != 0)
                for kind in (TOKENS, PAIRS):
                    at = [0, *np.searchsorted(keys[kind], cuts).tolist(), len(keys[kind])]
                    yield pd.DataFrame([{"kind": kind, "range": k, "chunk": row["chunk"], "dev": row["dev"],
                                         "keys": small(np.diff(keys[kind][a:b], prepend=np.uint64(0))),
                                         "train": small(train[kind][a:b])}
                                        for k, (a, b) in enumerate(zip(at, at[1:]))])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        own = [np.cumsum(large(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
        sizes = list(map(len, own))
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        counts = np.concatenate(list(map(large, group["train"])))
        sums = {"train": np.bincount(at, counts, len(keys)),
                "dev": np.bincount(at, counts * np.repeat(group["dev"].to_numpy(bool), sizes), len(keys))}
        places = np.split(at, np.cumsum(sizes)[:-1])
        words = int((sums["train"] > 0).sum()) if group["kind"].iloc[0] == TOKENS else 0
        return pd.DataFrame({"chunk": group["chunk"], "kind": group["kind"], "range": group["range"],
                             "train": [small(sums["train"][x]) for x in places],
                             "dev": [small(sums["dev"][x]) if dev else None for x, dev in zip(places, group["dev"])],
                             "words": [words] + [0] * (len(group) - 1)})

    blocks = packed.mapInPandas(sent, "kind int, range int, chunk long, dev boolean, keys binary, train binary")
    return (blocks.groupBy("kind", "range")
            .applyInPandas(added, "chunk long, kind int, range int, train binary, dev binary, words long"))


def gathered(parts: pd.DataFrame, column: str) -> dict[int, np.ndarray]:
    """A chunk's corpus counts by kind, in the order of its keys."""
    parts = parts.sort_values("range")
    return {kind: np.concatenate([np.empty(0, np.int64), *map(large, parts[column][parts["kind"] == kind])])
            for kind in (TOKENS, PAIRS)}


def bucket(count: Column) -> Column:
    """The context-frequency bucket: 0 for unseen contexts, else one more than the binary logarithm."""
    return F.when(count <= 0, 0).otherwise(F.floor(F.log2(F.greatest(count, F.lit(1)).cast("double"))) + 1).cast("int")


def learn_weights(held: DataFrame, tokens: int, words: int) -> list[tuple[float, float, float]]:
    """Weights of pair, token and uniform share for each context bucket.

    ``held`` has counts without the development part (``pair``, ``context``, ``token``) and ``n``, how often
    they occur together in it. A bucket that it does not reach takes the weights of all together.
    """
    share = [F.when(F.col("context") > 0, F.col("pair") / F.col("context")).otherwise(0.0),
             F.col("token") / F.lit(float(max(tokens, 1))), F.lit(1.0 / (words + 1))]
    held = written(held.select(bucket(F.col("context")).alias("bucket"), "n", *[s.alias(f"p{k}") for k, s in enumerate(share)]),
                   "held")
    weights = [(1 / 3,) * 3] * MOST_BUCKETS
    for _ in range(ROUNDS):
        w = F.element_at(F.array(*[F.array(*map(F.lit, x)) for x in weights]), F.col("bucket") + 1)
        part = [w[k] * F.col(f"p{k}") for k in range(3)]
        found = (held.groupBy("bucket").agg(*[F.sum(F.col("n") * p / (part[0] + part[1] + part[2])).alias(f"s{k}")
                                              for k, p in enumerate(part)]).collect())
        sums = {r["bucket"]: (r["s0"], r["s1"], r["s2"]) for r in found}
        total = [sum(s[k] for s in sums.values()) for k in range(3)]
        every = tuple(t / sum(total) for t in total) if sums else weights[0]
        weights = [tuple(x / sum(sums[b]) for x in sums[b]) if b in sums else every for b in range(MOST_BUCKETS)]
    return weights


def score(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the training documents.

    Documents whose crc32 of the id, modulo FOLDS, is 0 are held out and never learned from; those with
    1 also serve to set the mixture weights. Tokens are words between white space with A-Z in lower
    case, and one end per text.

    Returns ``id_column``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single tokens with 0.1 added to each count) and ``score``. One row for each input
    row; a NULL text is only an end; a NULL id counts as an empty one.
    """
    fold = F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS
    docs = df.select(F.col(id_column).alias("id"), fold.cast("int").alias("fold"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    packed = written(chunks(docs), "chunks")
    sizes = packed.select(F.explode(F.arrays_zip("folds", "lengths")).alias("d")).agg(*[
        F.coalesce(F.sum(F.when(c, of)), F.lit(0)).alias(n + what)
        for n, c in (("all", F.lit(True)), ("train", F.col("d.folds") != 0), ("dev", F.col("d.folds") == 1))
        for what, of in (("", F.col("d.lengths")), ("_texts", F.lit(1)))]).first()
    counts = written(corpus_counts(packed, sizes["all"] // RANGE_TOKENS + 1), "counts")
    words = counts.agg(F.coalesce(F.sum("words"), F.lit(0)).alias("v")).first()["v"]

    def held(chunk: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        c, train, dev = Chunk(chunk.iloc[0]), gathered(parts, "train"), gathered(parts, "dev")
        rest = {kind: train[kind] - dev[kind] for kind in train}
        rows = c.looked_up(rest, sizes["train_texts"] - sizes["dev_texts"])
        frame = pd.DataFrame(rows, columns=["pair", "context", "token"])
        return frame.groupby(["pair", "context", "token"], as_index=False).size().rename(columns={"size": "n"})

    development = packed.filter("dev").groupBy("chunk").cogroup(counts.filter("dev is not null").groupBy("chunk"))
    weights = learn_weights(development.applyInPandas(held, "pair long, context long, token long, n long")
                            .groupBy("pair", "context", "token").agg(F.sum("n").alias("n")),
                            sizes["train"] - sizes["dev"], words)
    table, train = np.array(weights), sizes["train"]

    def scored(chunk: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        c = Chunk(chunk.iloc[0])
        pair, context, token = c.looked_up(gathered(parts, "train"), sizes["train_texts"]).T
        w = table[np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0)]
        p = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * token / max(train, 1) + w[:, 2] / (words + 1))
        base = np.log10((token + 0.1) / (train + 0.1 * (words + 1)))
        per_text = lambda x: np.add.reduceat(x, c.starts)
        return pd.DataFrame({"id": list(chunk["ids"].iloc[0]), "held_out": np.asarray(chunk["folds"].iloc[0]) == 0,
                             "n_tokens": c.lengths, "n_known": per_text((token > 0).astype(np.int64)),
                             "train_tokens": train, "base_score": per_text(base), "score": per_text(np.log10(p))})

    out = (f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    both = packed.groupBy("chunk").cogroup(counts.groupBy("chunk"))
    return both.applyInPandas(scored, out).withColumnRenamed("id", id_column)
