"""Near duplicates by shared word shingles: MinHash bands, Bayesian pruning, exact sets.

A text counts as the set of its distinct shingles. Equal sets are one node.
Nodes whose MinHash signatures agree in a whole band meet in a bucket. Pairs
that meet are first compared by signature, one batch of hashes after another,
and dropped as soon as the chance that they are similar enough falls below a
chosen bound. What survives is confirmed on the full sets.

No bucket is expanded into all its pairs. First each member meets the first
member of its buckets, and the links found make components. Only buckets that
still hold several components are compared further, in blocks of bounded size,
and there only until their components are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.byte_text import LOWER, Texts, annotate, groups, mix, per_text, repeats, slices
from brokerledger.llm.components import connected_components
from brokerledger.llm.measures import Words, within_text
from brokerledger.plans.store import new_run_dir, write_table

SHINGLE_WORDS = 4
PERCENT = 80

#: Two sets of similarity 0.8 miss each other in all bands once in 300,000 times.
BANDS, BAND_HASHES = 32, 5
HASHES = BANDS * BAND_HASHES

#: Hashes compared at a time, and the chance of a similar pair at which one is dropped.
BATCH = 32
MISS = 1e-6

#: Members of a bucket that are compared in one task.
BLOCK = 1024

_RANDOM = np.random.default_rng(20_200_101)
_MASK = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and the text each is in, in order of text.

    A text with fewer words than a shingle has one, made of all its words.
    """
    texts.data = LOWER[texts.data]
    words = Words.of(texts)
    count = np.diff(words.first)
    at = np.flatnonzero((np.arange(len(words.start)) + width <= words.first[1:][words.text]) | (count < width)[words.text])
    short = (count < width)[words.text[at]]
    at = at[~short | (at == words.first[:-1][words.text[at]])]
    key = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        inside = at + k < words.first[1:][words.text[at]]
        key[inside] = mix(key[inside] + words.hash[at[inside] + k])
    new = ~repeats(within_text(words.text[at], key))[0]
    return key[new], words.text[at][new]


def signatures(keys: np.ndarray, of: np.ndarray, n_texts: int) -> np.ndarray:
    """One byte of each of the MinHash values of every text (texts x hashes); zeros without shingles."""
    out = np.zeros((n_texts, HASHES), dtype=np.uint8)
    if len(keys):
        start = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        small = (keys >> np.uint64(32)).astype(np.uint32)
        for i in range(HASHES):
            out[of[start], i] = np.minimum.reduceat((small ^ _MASK[i]) * _FACTOR[i], start) & np.uint32(0xFF)
    return out


def _marks(keys: np.ndarray, of: np.ndarray, n_texts: int) -> dict[str, np.ndarray]:
    """The size of each text's set and two sums over it, which together tell sets apart."""
    ends = np.searchsorted(of, np.arange(n_texts + 1))
    sums = [per_text(mix(keys ^ np.uint64(seed)).view(np.int64), ends) for seed in (0, 1)]
    return {"n": np.diff(ends), "set_a": sums[0], "set_b": sums[1]}


def least_matches(percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """For each number of batches compared, the hashes that must agree to go on.

    Any share of agreeing hashes counts as equally likely beforehand. Of n
    compared hashes m agree; the chance that the share to expect at the
    threshold is reached is then that of at most m hits in n + 1 draws.
    """
    similar = percent / 100
    share = similar + (1 - similar) / 256  # bytes also agree by chance
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * share**m * (1 - share) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def compare(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices that stay possible to the end, and how many hashes agree in each."""
    rows, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for batch, least in enumerate(bounds):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + np.count_nonzero(left[rows, part] == right[rows, part], axis=1)
        stay = matches >= least
        rows, matches = rows[stay], matches[stay]
    return rows, matches


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), HASHES)


def _sized(a: str, b: str, percent: int) -> Column:
    """Whether two sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``u``, ``v`` and ``matches`` of the pairs whose signatures leave them possible."""
    bounds = least_matches(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matches = compare(_matrix(batch["of_u"]), _matrix(batch["of_v"]), bounds)
            yield pa.RecordBatch.from_arrays([batch["u"].take(rows), batch["v"].take(rows), pa.array(matches)], names=["u", "v", "matches"])

    ends = [nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(f"of_{x}")) for x in "uv"]
    both = pairs.join(ends[0], "u").join(ends[1], "v").where(_sized("n_u", "n_v", percent))
    return both.select("u", "v", "of_u", "of_v").mapInArrow(run, "u long, v long, matches long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["of_u"]) if batch.num_rows else ():
                part = batch.slice(lo, hi - lo)
                sets = [shingles(Texts(part[c]), width) for c in ("of_u", "of_v")]
                sizes = [np.bincount(of, minlength=len(part)) for _, of in sets]
                keys = [within_text(of, key) for key, of in sets]
                at = np.intersect1d(*keys, assume_unique=True, return_indices=True)[1]
                common = np.bincount(sets[0][1][at], minlength=len(part))
                similar = np.flatnonzero(100 * common >= percent * (sizes[0] + sizes[1] - common))
                yield pa.RecordBatch.from_arrays([part["u"].take(similar), part["v"].take(similar)], names=["u", "v"])

    ends = [texts.select(F.col("node").alias(x), F.col("text").alias(f"of_{x}")) for x in "uv"]
    return pairs.select("u", "v").join(ends[0], "u").join(ends[1], "v").mapInArrow(run, "u long, v long")


def _links_across(members: DataFrame, nodes: DataFrame, texts: DataFrame, components: DataFrame, percent: int, width: int) -> DataFrame:
    """Links ``u``, ``v`` that join what is connected among the components that share a bucket.

    Buckets are cut into blocks, and every two blocks of a bucket meet once.
    """
    bounds = least_matches(percent)
    placed = members.join(components.withColumnRenamed("component", "c"), "node", "left").withColumn("c", F.coalesce("c", "node"))
    mixed = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("size")).where("low <> high")
    rows = placed.join(mixed.select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "key")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
    rows = rows.join(nodes.select("node", "n", "signature"), "node").join(texts, "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["key", "a", "b"]):
            u, v = _join_group(group, bounds, percent, width)
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    met = rows.select("key", "a", "b", "own", "band", "node", "c", "n", "signature", "text")
    return met.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b").mapInArrow(run, "u long, v long")


def _join_group(group: pa.Table, bounds: list[int], percent: int, width: int) -> tuple[list[int], list[int]]:
    """Confirmed links between components of one group, none between those it has joined already.

    A pair that shares several bands is left to the first of them. The
    likeliest pairs come first, so that most others need no look at their sets.
    """
    node, c, n, own = (group[x].to_numpy() for x in ("node", "c", "n", "own"))
    signature, band = _matrix(group["signature"]), group["band"][0].as_py()
    within = own.min() == own.max()
    found = []
    for i in range(len(node) - 1):
        sized = 100 * np.minimum(n[i + 1 :], n[i]) >= percent * np.maximum(n[i + 1 :], n[i])
        at = np.flatnonzero(sized & (c[i + 1 :] != c[i]) & (within | (own[i + 1 :] != own[i]))) + i + 1
        if len(at):
            rows, matches = compare(np.broadcast_to(signature[i], (len(at), HASHES)), signature[at], bounds)
            shared = (signature[at[rows]] == signature[i]).reshape(-1, BANDS, BAND_HASHES).all(axis=2)
            here = shared.argmax(axis=1) == band
            found.append(np.stack([np.full(here.sum(), i), at[rows][here], matches[here]]))
    left, right, matches = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
    if not len(left):
        return [], []
    keys, of = shingles(Texts(group["text"].chunk(0)), width)
    ends = np.searchsorted(of, np.arange(len(node) + 1))
    joined, links = {}, []

    def root(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    order = np.argsort(-matches, kind="stable")
    for i, j in zip(left[order].tolist(), right[order].tolist()):
        a, b = root(c[i]), root(c[j])
        if a != b:
            common = len(np.intersect1d(keys[ends[i] : ends[i + 1]], keys[ends[j] : ends[j + 1]], assume_unique=True))
            if 100 * common >= percent * (n[i] + n[j] - common):
                joined[max(a, b)] = min(a, b)
                links.append((node[i], node[j]))
    return [u for u, _ in links], [v for _, v in links]


def near_duplicates(documents: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked where at least ``percent`` in a hundred of the
    distinct shingles of both are common to both. ``component_id`` is the
    smallest doc_id that a chain of links reaches, itself included, and NULL
    if they all lack one; ``kept`` marks the document that has this id. Texts
    that are NULL or have no word are linked with nothing and kept. Rows that
    repeat a doc_id come out as often as they went in. Other columns are not
    returned.
    """
    folder = new_run_dir(documents.sparkSession, "minhash_duplicates")

    def measure(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        keys, of = shingles(texts, width)
        found = signatures(keys, of, len(texts))
        return _marks(keys, of, len(texts)) | {"signature": pa.array([r.tobytes() for r in found], pa.binary())}

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    of_set = ["set_a", "set_b"]
    marked = write_table(annotate(source, measure, "n long, set_a long, set_b long, signature binary", ["doc_id"]), f"{folder}/documents")
    sets = marked.where("n > 0").groupBy("n", *of_set).agg(F.min("doc_id").alias("least"), F.first("signature").alias("signature"))
    sets = sets.orderBy(F.col("least").asc_nulls_last())  # so that nodes are numbered in this order
    nodes = write_table(sets.withColumn("node", F.monotonically_increasing_id()), f"{folder}/nodes")

    bands = [F.xxhash64(F.substring("signature", i * BAND_HASHES + 1, BAND_HASHES), F.lit(i)) for i in range(BANDS)]
    keyed = nodes.select("node", F.posexplode(F.array(*bands)).alias("band", "key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = write_table(keyed.join(first.drop("size"), "key"), f"{folder}/members")

    met = members.where("node <> first").select(F.col("first").alias("u"), F.col("node").alias("v")).distinct()
    # One link joins a node to its component, so only the likeliest is confirmed at first.
    best = _likely(met, nodes, percent).groupBy("v").agg(F.max_by("u", F.struct("matches", "u")).alias("u"))
    texts = write_table(_texts_of(source, members.select("node").distinct(), nodes, width), f"{folder}/texts")
    links = write_table(_confirmed(best, texts, percent, width), f"{folder}/links")
    others = _links_across(members, nodes, texts, connected_components(links), percent, width)

    # The first node of a component is that of its smallest doc_id.
    smallest = nodes.select(F.col("node").alias("component"), F.col("least").alias("component_id"))
    joined = connected_components(links.unionByName(others)).join(smallest, "component").select("node", "component_id", F.lit(True).alias("linked"))
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least")).alias("component_id")
    known = nodes.join(joined, "node", "left").select(*of_set, F.lit(True).alias("worded"), component)
    component = F.when(F.col("worded"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    found = marked.withColumn("worded", F.col("n") > 0).join(known, ["worded", *of_set], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _texts_of(documents: DataFrame, wanted: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and the text of one document for each wanted node, found again by its set."""

    chosen = nodes.join(wanted, "node").select("node", "set_a", "set_b", F.coalesce("least", F.lit(0)).alias("id"))
    marked = annotate(documents, lambda t: _marks(*shingles(t, width), len(t)), "n long, set_a long, set_b long").withColumn("id", F.coalesce("doc_id", F.lit(0)))
    return marked.join(chosen, ["set_a", "set_b", "id"]).groupBy("node").agg(F.first("text").alias("text"))
