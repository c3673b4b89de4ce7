"""Chat formatting, importance resampling and token alignment against plain brute force, on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat_format, resampling, token_alignment

# ---------------------------------------------------------------- chat formatting

# Made-up chat turns: control strings, escaped ones, backslashes and marks at the edges of texts.
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi <next> there</turn>\n"), (1, 2, "assistant", "\\<turn:user>"),
    (1, 3, "user", "<"), (1, 4, "assistant", "\\/turn> ü🎉"), (1, 4, "assistant", "\\/turn> ü🎉"),
    (2, 1, "assistant", "<\\/turn> <\\\\next <turn"), (2, 0, "system", None), (2, 2, None, "no role"), (2, 3, "", "empty role"),
    (3, None, "tool> a/b\n", "odd role"), (3, None, "assistant", ""), (4, 0, "user", ""), (5, 0, "assistant", "long " * 40_000),
    (None, 0, "user", "stray"), (None, 0, "user", "another stray"),
]


def _turns(spark, rows=TURNS):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")


def _conversations(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or "")
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0] if r[0] is not None else r, []).append(r)
    return [(k if isinstance(k, int) else None, sorted(v, key=key)) for k, v in by_id.items()]


def test_every_turn_is_read_back_from_the_formatted_text(spark):
    found = chat_format.format_conversations(_turns(spark)).withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    got = sorted(repr((r.conv_id, [(t.role, t.text) for t in r.turns])) for r in found)
    assert got == sorted(repr((i, [(r[2], r[3] or "") for r in rows])) for i, rows in _conversations(TURNS))


def test_neighbours_of_one_role_share_a_block_and_only_answers_count(spark):
    found = {r.conv_id: r for r in chat_format.format_conversations(_turns(spark)).filter("conv_id is not null").collect()}
    assert found[1].formatted == ("<turn:user>Hello</turn>\n<turn:assistant>Hi <\\next> there<\\/turn>\n<next>\\<\\turn:user></turn>\n"
                                  "<turn:user><</turn>\n<turn:assistant>\\/turn> ü🎉<next>\\/turn> ü🎉</turn>\n")
    for i, rows in _conversations(TURNS):
        if i is not None:
            counted = [found[i].formatted[s.start:s.end] for s in found[i].loss_spans]
            assert [re.sub(r"<\\(\\*(?:/?turn|next))", r"<\1", c) for c in counted] == [r[3] for r in rows if r[2] == "assistant"]


def test_conversation_digests(spark):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for i, rows in _conversations(TURNS):
        loss = "".join(r[3] or "" for r in rows if r[2] == "assistant")
        want.append((i, len(rows), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows)), len(loss), sha(loss)))
    got = [tuple(r)[:5] for r in chat_format.conversation_digests(_turns(spark)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert chat_format.conversation_digests(_turns(spark).limit(0)).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = np.random.default_rng(1)
    parts = ["<", "\\", "/", "turn", "next", ">", "a", "\n"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat_format.escape(F.col("t")).alias("e")).select(
        "t", "e", chat_format.unescape(F.col("e")).alias("u")).collect()
    assert all(r.u == r.t and not re.search(r"<(/?turn|next)", r.e) for r in rows)


# ---------------------------------------------------------------- importance resampling

WORDS = "alpha beta gamma delta 42 été 日本語 x".split()


def _corpus(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(60)]
    texts += [None, "", " ,;\n", texts[0], texts[0], "ÉTÉ Beta-BETA_beta'42", "w" * 100_000, "a b " * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[1]), (3, texts[3])]
    return rows, spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")


def _features(text, n):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [" ".join(words[i:i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("n, buckets", [(1, 10_000), (3, 50)])
def test_resampling_matches_brute_force(spark, n, buckets):
    rows, docs = _corpus(spark)
    target = ["alpha alpha 42 beta", None, "été " * 30]
    bucket = lambda f: crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in rows for f in _features(t, n)[1])
    t = Counter(bucket(f) for x in target for f in _features(x, n)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    want = []
    for doc_id, text in rows:
        n_words, features = _features(text, n)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in features)
        want.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    eligible = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, w in enumerate(eligible[:len(eligible) * 30 // 100], 1):
        w[4] = rank
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, max_words=n, buckets=buckets)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(tuple(w[:5])) for w in want)


def test_table_tells_apart_ngrams_with_equal_hashes(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda data: len(data) % 3)
    grams = resampling.ngrams(["aa bb aa cc ddd bb", "eee aa ddd"])
    table = resampling.NgramTable(grams)
    words = [grams.data[a:b] for a, b in zip(grams.starts, grams.ends)]
    slots = dict(zip(words, table.slots))
    assert len(set(slots.values())) == len(slots) == 5
    assert all(slots[w] == s for w, s in zip(words, table.slots))
    assert {w: table.count[s] for w, s in slots.items()} == Counter(words)
    assert all(table.bucket[s] == crc32(w) % resampling.BUCKETS for w, s in slots.items())


def test_resampling_of_empty_tables(spark):
    docs = _corpus(spark)[1]
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()


# ---------------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


ALIGNED = [None, "", " ", "  two  spaces ", "The quick brown fox's unbelievable jump", "The quick brown fox", "Ünï 日本語 🎉🎉 <|endoftext|> <s> <0x41>",
           "U+2581 ▁ is lost", "line\n\n\tbreaks\x00 and zero", "é" * 5000, "a " * 3000, "The quick brown fox"]


def _brute_force(tokenizers, texts):
    encoder = token_alignment.Encoder(*tokenizers)
    docs, counts = [], Counter()
    for text in texts:
        a = encoder.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = encoder.b.encode(text) if text else []
        data = f" {text}".encode() if text else b""
        if b"".join(encoder.bytes_a[i] for i in a) != data or b"".join(encoder.bytes_b[i] for i in b) != data:
            a, b = [], []
        spans = []
        for ids, sizes in ((a, encoder.sizes_a), (b, encoder.sizes_b)):
            ends = np.cumsum([sizes[i] for i in ids], dtype=int).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        links, j = [], 0
        for start, end, x in spans[0]:
            while j and spans[1][j][0] > start:
                j -= 1
            while j < len(b) and spans[1][j][0] < end:
                if spans[1][j][1] > start:
                    links.append((x, spans[1][j][2]))
                j += 1
            j = max(j - 1, 0)
        shared = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}
        groups = []
        for side in spans:
            in_group = lambda span: sum(e < span[1] for e in ordered) if len(shared) < 50 else np.searchsorted(ordered, span[1])
            ordered = sorted(shared)
            groups.append([[s[2] for s in g] for _, g in groupby(side, in_group)])
        text_form = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in zip(*groups))
        docs.append((len(a), len(b), len(shared), links, hashlib.sha256(text_form.encode()).hexdigest() if a else ""))
        counts.update(set(links))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return [(n_a, n_b, g, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), sha)
            for n_a, n_b, g, links, sha in docs]


def test_alignment_matches_brute_force(spark, tokenizers):
    rows = [(i, t, 0) for i, t in enumerate(ALIGNED)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(docs, *tokenizers).collect()}
    want = _brute_force(tokenizers, ALIGNED)
    assert [found[i] for i in range(len(ALIGNED))] == want
    assert want[0] == want[1] == want[7] == (0, 0, 0, 0, 0, 0, "")
    assert token_alignment.align_documents(docs.limit(0), *tokenizers).count() == 0


def test_shared_cuts_find_every_common_end():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 10, 200):
        for density in (0.1, 0.5, 1.0):
            a, b = (np.union1d(rng.choice(np.arange(1, size + 1), max(1, int(size * density)), replace=False), [size]) for _ in range(2))
            cut = token_alignment.shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
            assert (a[cut] == np.intersect1d(a, b)).all()
