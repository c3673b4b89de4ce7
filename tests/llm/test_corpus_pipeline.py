"""All stages from raw documents to sequences, with columns whose names the stages might use themselves."""

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import data_dir


def test_sequences_can_be_built_from_the_result_alone(spark, workdir):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    clash = {name: F.lit(1) for name in ("_score", "_score_good", "_secrets", "_id", "_hash", "_group", "_alone", "row")}
    docs.withColumns(clash).write.parquet(f"{workdir}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{workdir}/labels.parquet")
    rows = corpus_pipeline.run(spark, workdir, f"{workdir}/out").collect()
    stages = [spark.read.parquet(f"{workdir}/out/{i}") for i in range(len(corpus_pipeline.STAGES) - 1)]
    assert all(set(s.columns) == set(docs.columns) | set(clash) for s in stages)
    counts = [docs.count(), *[s.count() for s in stages]]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.content)))
        sequences[r.sequence_id].append(r)
    assert {i: b"".join(c for _, c in sorted(p)) for i, p in pieces.items()} == {r.doc_id: (r.text or "").encode() for r in stages[-1].collect()}
    for s in sequences.values():
        assert sorted(r.position for r in s) == list(range(len(s))) and sum(r.n_tokens for r in s) <= s[0].sequence_length
