"""Text operators against brute-force versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from quotelake.llm import bpe, mixing, ngram, quality, toxicity
from quotelake.llm.fingerprints import PrefixHashes, common_extension, edited_fingerprints, fingerprint, joined_fingerprint
from quotelake.llm.licenses import NAMES, PHRASES, TEMPLATES, TERMS, license_scan, template_matches
from quotelake.llm.lines import within_edits, without_repeated_lines
from quotelake.llm.near_duplicates import _probably_in, _stored_by_id, near_duplicate_groups
from quotelake.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, score string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(spark, texts: list[str | None]):
    """Texts under ascending ids, with an extra column whose name some results use."""
    return spark.createDataFrame([(k, t, f"s{k % 3}", "extra") for k, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "One", "one", "two words", " \n "]
    for _ in range(12):
        words = sentence(rng, 60, 5000).split()
        for changes in (0, 0, 1, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r for r in near_duplicate_groups(table(spark, texts), words=4).collect()}
    assert {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))} == {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()}


def test_stored_sets_are_not_shuffled_to_be_compared(spark):
    sets = spark.range(1000).select("id", F.array("id").alias("shingles"))
    with _stored_by_id(sets, f"{fresh_dir(spark, 'stored-sets')}/sets") as stored:
        joined = stored.join(spark.range(1000).hint("merge"), "id")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert joined.count() == 1000


def test_few_texts_without_candidates_pass_the_filter(spark):
    ids = spark.range(0, 20_000, 10)
    passed = {r.id for r in spark.range(20_000).where(_probably_in(ids, "id")).collect()}
    assert passed >= set(range(0, 20_000, 10)) and len(passed) < 2_100


def test_near_duplicates_in_a_crowd_with_a_common_passage(spark):
    common = " ".join(f"c{k}" for k in range(85))
    texts = [" ".join([common, *(f"p{n % 2000}x{k}" for k in range(5)), *(f"d{n}x{k}" for k in range(10))]) for n in range(4000)]
    found = near_duplicate_groups(table(spark, texts), words=1).select("doc_id", "component_id").collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n % 2000 for n in range(4000)}


def test_token_ids_equal_the_public_encoder():
    rng = random.Random(1)
    ranks = bpe.read_ranks(ranks_path())
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = list("  \n\t'stremvlldab,.!19éß中\U0001f600 ½")
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)] + ["", None, "a" * 5000, "don't WE'LL x'd"]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == public.encode_ordinary(text or "")
        assert encoder.decode(ids.tolist()).decode() == (text or "")


def test_encode_and_decode_round_trip(spark):
    docs = table(spark, ["Hello world", None, "", "naïve\n\n text"])
    ids = bpe.encode(docs, ranks_path())
    assert [r.decodes for r in ids.collect()] == [True] * 4
    assert sorted(r.text for r in bpe.decode(ids, ranks_path()).collect()) == ["", "", "Hello world", "naïve\n\n text"]


def test_joined_texts_have_the_fingerprint_of_the_whole():
    one, other = "The quick brown fox jumps over the lazy dog. é😀 " * 9, "ab" * 400 + "Pack my box with five dozen jugs."
    for kept, taken in [(0, 0), (3, 40), (40, 3), (16, 16), (15, 16), (200, 833), (len(one), 31)]:
        text = one[:kept] + other[:taken]
        assert joined_fingerprint(PrefixHashes(one), kept, PrefixHashes(other), taken, text) == fingerprint(PrefixHashes(text))


def test_prefix_hashes_find_common_extensions():
    rng = random.Random(2)
    one, other = ("".join(rng.choices("ab", k=300)) for _ in range(2))
    a, b = PrefixHashes(one), PrefixHashes(other)
    for _ in range(200):
        i, j = rng.randrange(300), rng.randrange(300)
        n = next((k for k in range(300 - max(i, j)) if one[i + k] != other[j + k]), 300 - max(i, j))
        assert common_extension(a, i, b, j) == n
    assert fingerprint(a) != fingerprint(b)


def test_edited_texts_take_the_start_of_the_next_document(spark):
    texts = ["first", None, "", "a longer tèxt than the others", "same", "same"]
    rows = {r.doc_id: r for r in edited_fingerprints(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[k - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(text) and 0 <= rows[k].near_edited <= 1
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1


def edit_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        fresh = [i]
        for j, y in enumerate(b, 1):
            fresh.append(min(row[j] + 1, fresh[-1] + 1, row[j - 1] + (x != y)))
        row = fresh
    return row[-1]


def test_banded_distance_equals_the_full_one():
    rng = random.Random(3)
    for _ in range(5000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randrange(8))) for _ in range(2))
        assert within_edits(a, b) == (edit_distance(a, b) <= 2)


def test_lines_stay_where_they_first_occur(spark):
    rng = random.Random(5)
    pool = [sentence(rng, 9) for _ in range(25)]
    texts: list[str | None] = [None, "", "short\nshort"]
    for _ in range(40):
        lines = []
        for line in rng.choices(pool, k=4):
            for _ in range(rng.choice((0, 0, 1, 2, 3))):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(("", "#", line[at] + "#")) + line[at + 1 :]
            lines.append(line)
        texts.append("\n".join(lines))
    seen: list[bytes] = []
    expected = {}
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            raw = line.encode()
            if len(raw) < 30:
                kept.append(line)
                continue
            if not any(abs(len(x) - len(raw)) < 3 and edit_distance(x, raw) <= 2 for x in seen):
                kept.append(line)
            seen.append(raw)
        expected[k] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in without_repeated_lines(table(spark, texts)).collect()} == expected


def test_language_model_scores(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 30, 40) for _ in range(60)] + [None, "", "W1 w2"]
    model = ngram.train(table(spark, texts))
    counts: dict[str, int] = {}
    for text in texts:
        for word in [*(text or "").lower().split(), "</s>"]:
            counts[word] = counts.get(word, 0) + 1
    total, words = sum(counts.values()), len(counts)
    for row in model.score(table(spark, ["w1 unseen", None])).collect():
        tokens = ["w1", "unseen", "</s>"] if row.doc_id == 0 else ["</s>"]
        assert row.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (total + words + 1)) for t in tokens))
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens)) and row.score < 0
    # After any known word the probabilities of all words, the end and one unknown word add up to 1.
    every = [w for w in counts if w != "</s>"]
    scores = {r.source: r.s for r in model.score(spark.createDataFrame([(w, f"w1 {w}") for w in [*every, "unseen"]], "source string, text string")).select("source", F.col("score").alias("s")).collect()}
    alone = next(r.score for r in model.score(spark.createDataFrame([("w1",)], "text string")).collect())
    hashes = {w: _token_hash(w) for w in [*every, "unseen"]}
    mass = 0.0
    for word in hashes:
        _, _, logs = model.score_tokens(np.array([_token_hash("w1"), hashes[word], 0], np.uint64), np.array([0, 3]))
        mass += 10 ** logs[1]
    _, _, logs = model.score_tokens(np.array([_token_hash("w1"), 0], np.uint64), np.array([0, 2]))
    assert mass + 10 ** logs[1] == pytest.approx(1, abs=1e-6) and alone == pytest.approx(logs.sum()) and len(scores) == len(every) + 1


def _token_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(ngram.span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def test_license_phrases_and_notices(spark):
    texts = ["x CC-BY cc by y\nAll rights reserved", None, "", "Intro\nReleased under the MIT License.\nmore", "the license under a released car"]
    rows = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan(table(spark, texts)).orderBy("doc_id").collect()]
    assert rows[:4] == [(9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (7, 0, None, None, "", "mit")]
    assert rows[4][5] == ""


def test_license_notices_over_line_breaks_and_scattered_words(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    scattered = " ".join(f"{word} {'filler ' * 9}" for word in "this work is dedicated to the public domain".split())
    texts = [bsd, "filler " * 70 + bsd + " filler" * 70, scattered, *("filler " * n + bsd for n in range(30, 50))]
    labels = {r.doc_id: r.labels for r in license_scan(table(spark, texts)).collect()}
    assert labels == {k: "" if k == 2 else "bsd" for k in range(len(texts))}


def test_license_templates_are_told_from_their_relatives(spark):
    texts = {notice: {label} for notice, label in TEMPLATES.items()} | {
        "This library is free software licensed under the GNU General Public License": {"gpl"},
        "Licensed under the License, Version 2.0.": set(),
        "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.": {"cc-by", "cc-by-sa"},
        "This work is licensed by Ann under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
    }
    # The phrases of the scan itself keep their labels, whatever follows them.
    words = {text: " ".join(re.findall(r"[a-z0-9]+", text.lower())) for text in texts}
    expected = {k: labels | {label for phrase, label in PHRASES.items() if phrase in words[text]} for k, (text, labels) in enumerate(texts.items())}
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in license_scan(table(spark, list(texts))).collect()}
    assert found == expected


def test_license_join_equals_comparing_every_run(spark):
    rng = random.Random(9)
    templates = {"the quick brown fox jumps over the lazy dog": "fox", "a lesser quick fox sleeps": "small", "mit lazy dog": "dog"}
    pool = sorted({word for notice in templates for word in notice.split()}) + ["affero", "other", "more"]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(150)]
    for notice in list(templates) * 20:
        words = notice.split()
        words[rng.randrange(len(words))] = rng.choice(pool)
        texts.append(" ".join([*rng.choices(pool, k=rng.randrange(30)), *words, *rng.choices(pool, k=rng.randrange(9))]))
    expected = set()
    for k, text in enumerate(texts):
        words = text.split()
        for notice, label in templates.items():
            wanted, n = set(notice.split()), len(notice.split())
            telling = wanted & {*TERMS, *NAMES}
            runs = [set(words[at : at + size]) for at in range(len(words)) for size in (n, 2 * n)]
            if any(100 * len(run & wanted) >= 70 * len(wanted) and telling <= run and run & set(TERMS) <= wanted for run in runs):
                expected.add((k, label))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = {(r.key, r.label) for r in template_matches(docs, templates, 70).collect()}
    assert found == expected and 50 < len(found) < 3 * len(texts)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    insults = ["grumblefink", "snortwaddle", "blatherskite"]  # made up for the test
    rows = []
    for k in range(600):
        words = sentence(rng, 40, 60).translate(str.maketrans("0123456789", "abcdefghij")).split()
        if k % 3 == 0:
            words[5:5] = rng.sample(insults, 2)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    rows.append((600, None, 1))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 450"))
    scored = model.score(labelled.where("doc_id >= 450")).collect()
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scored if r.doc_id < 600]
    assert len(scored) == 151 and np.mean(right) > 0.9 and all(0 <= r.score <= 1 for r in scored)


def test_quality_uses_text_and_site(spark):
    rng = random.Random(8)
    good = lambda: sentence(rng, 40, 5000)
    bad = lambda: "SPAM!! " * 30  # made up for the test
    rows = [(k, bad() if k % 4 == 0 else good(), "a" if k % 2 else None, "en", int(k % 4 != 0)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    weights = quality.train(docs)
    found = quality.quality_posteriors(docs.drop("quality"), weights).collect()
    assert {r.doc_id for r in found if r.quality >= 0.5} == {k for k in range(200) if k % 4}
    rates = {r.source: r.site_rate for r in found}
    assert rates["a"] > rates[None]


def test_mixture_stays_within_one_block_of_its_targets(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    slots = mixing.slots_of(weights, 97)
    taken = dict.fromkeys(slots, 0)
    for source, turn, slot in mixing.schedule(slots, 97):
        assert turn == taken[source]
        taken[source] += 1
        assert all(abs(taken[s] - n * (slot + 1) / 97) < 1 for s, n in slots.items())
    docs = spark.createDataFrame([(k, "x" * 99, None if k % 7 == 0 else "ab"[k % 2]) for k in range(500)], "doc_id long, text string, source string")
    mixed = mixing.in_order(mixing.mix(docs, block_chars=1000), 4).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(500))
    assert [(r.slot, r.place) for r in mixed] == sorted((r.slot, r.place) for r in mixed)


@pytest.mark.parametrize("groups, blocks", [(1000, 1), (50, 2)])
def test_every_source_of_many_follows_its_weight(spark, groups, blocks):
    """Documents of one block each, so a source's documents up to a slot are its blocks."""
    weights = {f"s{k}": 50.0 if k % 100 == 0 else 1.0 + k % 3 for k in range(700)}
    total = sum(weights.values())
    rows = [(n * 1000 + d, f"s{n}", "x" * 9, 1, 2, "a", "b") for n in range(700) for d in range(int(4 * weights[f"s{n}"]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, share int, parts int, Slot string, stream string")
    mixed = mixing.mix(docs, weights, block_chars=10, groups=groups)
    assert mixed.columns == ["doc_id", "source", "text", "share", "parts", "stream", "slot", "place"]
    found = mixed.orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    taken = dict.fromkeys(weights, 0)
    # Shares are whole slots of a period, 20 for each source on average.
    exact = {s: w / total for s, w in weights.items()}
    for at, r in enumerate(found[: len(found) * 3 // 4], 1):
        taken[r.source] += 1
        if at % 500 == 0:
            assert all(abs(taken[s] - exact[s] * at) < blocks + 0.1 * exact[s] * at + 0.1 for s in weights)


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [None]).limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert edited_fingerprints(none).count() == 0
    assert without_repeated_lines(none).count() == 0
    assert ngram.train(none).score(table(spark, ["a"])).count() == 1
    assert license_scan(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert bpe.round_trip_digests(none, ranks_path()).count() == 0
    model = toxicity.train(none.withColumn("toxic", F.lit(1)))
    assert model.score(table(spark, ["a"])).count() == 1
    weights = quality.train(none.withColumn("quality", F.lit(1)))
    assert quality.quality_posteriors(none.withColumn("lang", F.lit("en")), weights).count() == 0
