"""Near-duplicate texts and vectors, components, and the corpus pipeline, against brute force."""

import numpy as np
import pytest

import corpus_pipeline
from vitrine.llm import components, minhash, vector_dedup


def _smallest(n, links):
    """Smallest member of each node's component."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(70, 70), (3, 2)]
    found = components.components(spark.createDataFrame(links + [(None, 5)], "a long, b long")).collect()
    low = _smallest(200, links)
    assert {r.node: r.component for r in found} == {n: low[n] for n in {x for link in links for x in link}}


def _texts():
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    base = [[word() for _ in range(60)] for _ in range(12)]
    texts = [None, "", "  \n", "one", "One", "two words"]
    for words in base:
        for edits in (0, 0, 1, 2, 4, 6, 9, 14):
            copy = list(words)
            for at in rng.integers(0, 60, edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    return texts + ["shared " * 3000]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_texts(spark, size):
    texts = _texts()

    def shingled(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    sets = [shingled(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, texts[7], 1)],
                                 "doc_id long, text string, bands int")
    found = minhash.near_duplicates(docs, size).collect()
    low = _smallest(len(texts), links)
    assert len(found) == len(texts) + 2
    for r in found:
        i = 7 if r.doc_id is None else r.doc_id
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), low[i], r.doc_id == low[i])
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 1500).astype(np.uint64)
    for size in (1, 5, 1000):
        a, b = minhash.sketch(pool[:size], 1024), minhash.sketch(pool[size // 5:size + size // 5], 1024)
        shared = (size - size // 5) / (size + size // 5)
        assert abs((a == b).mean() - shared) < 0.08


def test_parity_maps_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(8)
    sets = []
    for size in (1, 4, 9, 50, 400, 5000):
        pool = rng.integers(0, 2 ** 63, 2 * size).astype(np.uint64)
        sets += [(pool[:size], pool[moved:size + moved]) for moved in {0, size // 20, size // 9, size // 5, size}]
    rows = [(len(a), len(b), len(np.intersect1d(a, b)), minhash.parity_map(a).tolist(), minhash.parity_map(b).tolist())
            for a, b in sets]
    df = spark.createDataFrame(rows, "na long, nb long, shared long, a array<long>, b array<long>")
    found = df.select("*", minhash._may_link(df["a"], df["b"], df["na"], df["nb"], 80).alias("may")).collect()
    for r in found:
        similar = 100 * r.shared >= 80 * (r.na + r.nb - r.shared)
        assert r.may or not similar
    assert not all(r.may for r in found)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.1, 0.14, 0.2)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 and 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], vectors[1].tolist()]
    rows += [(len(vectors) + i, v, None if i == 7 else 1) for i, v in enumerate(odd)]
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    links = [(i, j) for i in range(len(vectors)) for j in range(len(vectors)) if i != j and near[i, j] and rows[i][2] == rows[j][2]]
    low = _smallest(len(rows), links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for found in (vector_dedup.near_duplicate_vectors(df), vector_dedup.near_duplicate_vectors(df, tile_rows=16)):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
        assert got == {i: (sum(a == i for a, _ in links), low[i], low[i] == i) for i in range(len(rows))}
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_pipeline_stages(spark):
    sentence = lambda i: f"Report {i} from town {i * 7} tells how {i * 13} people met by the river {i * 3}."
    good = ["\n".join(sentence(100 * d + i) for i in range(12)) for d in range(20)]
    # Made-up rows: an exact copy, junk, a secret, a repeated row and empty texts.
    texts = good + [good[0], "\n".join("w### " * 12 for _ in range(9)), good[1] + '\ntoken = "0a1b2c3d4e5f".', None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.clean_lines(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    redacted = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert "0a1b2c" not in redacted[22].text and redacted[22].n_chars == len(redacted[22].text) and redacted[3].text == good[3]


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    # Made-up documents: two texts, each there twice or with one word changed.
    one, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("north", "south"))
    near = one.replace("north199", "west")
    rows = [(None, one), (None, one), (None, near), (None, other), (7, "a b c d e f g h"), (7, "p q r s t u v w"), (None, "x"), (None, "y"), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    texts = sorted(r["text"] if r["text"] != near else one for r in kept.collect())
    assert kept.columns == ["doc_id", "text"]
    assert texts == sorted([one, other, "a b c d e f g h", "p q r s t u v w", "x", "y"])
