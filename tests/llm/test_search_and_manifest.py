"""Ranked search, SimHash groups and the Merkle manifest against brute-force versions, on rows the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quotelake.llm import merkle, search, simhash
from quotelake.llm.search import LexicalIndex
from quotelake.llm.simhash import simhash_groups

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(rng: random.Random, words: int, vocabulary: int) -> str:
    # Small numbers are common, large ones rare.
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(words))


def ranked(texts: list[str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    counts = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    n, length = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(term for c in counts for term in c)
    found = set()
    for item, text in items.items():
        scores = []
        for doc, (c, size) in enumerate(zip(counts, lengths)):
            m = 75 + 25 * size * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("group_terms", [search.GROUP_TERMS, 30])
def test_search_equals_scoring_every_document(spark, monkeypatch, group_terms):
    monkeypatch.setattr(search, "GROUP_TERMS", group_terms)
    rng = random.Random(1)
    texts: list[str | None] = [None, "", " .,! ", "É é W1 w1", "x" * 50_000]
    texts += [sentence(rng, rng.choice((3, 30, 300)), 500) for _ in range(1500)]
    texts += texts[10:40] * 3
    items = {k: sentence(rng, rng.choice((1, 8, 40)), 700) for k in range(25)} | {90: None, 91: "", 92: "unseen", 93: "é w1 W1", 94: "w1 w1 w2"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("extra")).repartition(3)
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = LexicalIndex.build(docs).search(queries, k=7).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == ranked(texts, items, 7)


def test_search_skips_blocks_by_their_bounds():
    """In a shard with one matching cluster, only a small part of the documents is scored."""
    rng = np.random.default_rng(2)
    matrix = np.zeros((4000, 60), np.uint32)
    for topic in range(20):
        rows = slice(topic * 200, topic * 200 + 200)
        matrix[rows, topic * 3 : topic * 3 + 3] = rng.integers(400_000, 500_000, (200, 3))
    matrix[:, 59] = rng.integers(1, 100, 4000)
    columns = np.array([6, 7, 59])
    group = search.Group(np.arange(60, dtype=np.uint64), [columns], [np.ones(3, np.int64)], np.full(60, 1000))
    shard = search.Shard(group, np.arange(4000), matrix, {int(c): columns for c in columns})
    none = np.zeros(0, np.int64)
    scores, ids = shard.search(0, (none, none), 5)
    every = matrix[:, columns].astype(np.int64).sum(axis=1) * 1000
    expected = np.lexsort((np.arange(4000), -every))[:5]
    assert ids.tolist() == expected.tolist() and scores.tolist() == every[expected].tolist()
    # The list of the term that all documents hold is never opened.
    assert set(shard.lists) <= {6, 7}


def vote(text: str | None, words: int = 4) -> int:
    found = SPACED.findall((text or "").translate(LOWER))
    shingles = [" ".join(found[k : k + words]) for k in range(len(found) - words + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majority_votes():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "Zwei  Wörter", "a b c d", "a b c d e", " x\ty\x0bz\n\nA ", *(sentence(rng, rng.randrange(200), 90) for _ in range(200))]
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == [vote(t) for t in texts]


def components(prints: list[int], distance: int) -> list[int]:
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.mark.parametrize("meeting", [1_000_000, 3_000])
def test_links_connect_what_lies_within_four_bits(spark, meeting):
    """Small tasks are taken apart by further bits and must find the same."""
    rng = random.Random(4)
    prints = [0, 2**64 - 1, 1 << 63]
    for _ in range(25):
        start = rng.getrandbits(64)
        prints.append(start)
        for flips in (1, 2, 3, 4, 4, 5, 6):
            prints.append(start ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), meeting=meeting).collect()
    group = {p: p for p in signed}
    for _ in prints:
        for r in found:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
    wanted = components(prints, 4)
    assert len({(group[p], w) for p, w in zip(signed, wanted)}) == len(set(wanted)) == len(set(group.values()))


def test_simhash_groups_of_texts(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "x"]
    for _ in range(15):
        words = sentence(rng, 300, 9000).split()
        for _ in range(4):
            words[rng.randrange(300)] = f"y{rng.random()}"
            texts.append(" ".join(words))
    texts += texts[5:25]
    docs = spark.createDataFrame([(7 * k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [vote(t) for t in texts]
    group = components(prints, 4)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()} == {(7 * k, f"{p:016x}", 7 * g) for k, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(set(prints)) < len(texts)
    assert simhash_groups(docs.limit(0)).count() == 0


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root and for each leaf its place in every run and the run, from the leaf up."""
    paths: list[list] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for leaf, k in enumerate(at):
            paths[leaf].append((k % 3, runs[k // 3]))
        at = [k // 3 for k in at]
        nodes = [digest(run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 4, "": 1, "b": 28, "a": 3, "é": 10, "one": 1}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            k = len(rows) * 37 % 101
            text = None if k % 11 == 0 else f"line {k}\nänd more" if k % 3 else f"no break {k}"
            rows.append((k, text, None if k % 5 == 0 else "en", source, None if k % 7 == 0 else k, "extra"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))

    def leaf(row, text):
        return digest([field(row[0]), field(row[3]), field(row[2]), field(row[4]), field(text)])

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[3] == s) for s in order}
    trees = {s: tree([leaf(r, r[1]) for r in members[s]]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    expected = {}
    for place, source in enumerate(order):
        for row, path in zip(members[source], trees[source][1]):
            path = path + tops[place]
            text = row[1].replace("\n", "") if row[1] and row[0] % 2 == 0 else row[1]
            node = leaf(row, text)
            for at, run in path:
                node = digest([*run[:at], node, *run[at + 1 :]])
            proof = digest([x for at, run in path for k, x in enumerate(run) if k != at])
            expected[row[0]] = (leaf(row, row[1]), trees[source][0], root, proof, node, text == row[1])
    found = {r.doc_id: tuple(r)[1:] for r in merkle.verify(docs, received, levels=levels).collect()}
    assert found == expected


def test_manifest_of_few_and_of_repeated_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert merkle.verify(spark.createDataFrame([], schema), F.col("text")).count() == 0
    alone = merkle.verify(spark.createDataFrame([(1, "a", "en", "s", 1)], schema), F.col("text")).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.proof_sha256 == digest([])
    same = merkle.verify(spark.createDataFrame([(1, "a", "en", None, 1)] * 5 + [(None, None, None, None, None)], schema), F.col("text")).collect()
    assert len(same) == 6 and all(r.verified for r in same)
