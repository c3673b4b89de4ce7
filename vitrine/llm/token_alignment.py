"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizers cover the same bytes, so their tokens line up wherever a token
of each ends at the same byte. A shared end near the middle of a text is found
by bisection, and both halves are cut in the same way, until a stretch has no
shared end inside: its tokens form one group. Tokens whose bytes overlap are linked.

How often two token ids are linked is counted over all documents. Documents are
handled in blocks of bounded size. A block lists its different id pairs once,
the pairs are counted in a table, and only the counts that a block asked for come back
to it; no task and no driver holds the table.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.session import scratch_path, ship_package

BLOCK_BYTES = 2 << 20  # text of one block
ALIGNED_BYTES = 1 << 19  # text that is aligned at once
MAX_KNOWN = 250_000  # encoded stretches that a process remembers

# A space between two characters that are not white space begins a token in both tokenizers.
_SPACE_RUN = re.compile(r"\s\s")
_SPACE_CUT = re.compile(r"(?<=\S)(?= \S)")


def byte_level_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with both tokenizers; belongs to one process.

    ``byte_level`` is the JSON of a byte-level tokenizer, ``piece_model`` a
    SentencePiece model that puts a space before the text itself.
    """

    def __init__(self, byte_level: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_level_alphabet()
        special = self.a.get_added_tokens_decoder()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = token.encode() if i in special else bytes(alphabet[c] for c in token)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes_a = np.array([len(t) for t in self.bytes_a], dtype=np.int64)
        self.sizes_b = np.array([len(t) for t in self.bytes_b], dtype=np.int64)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        # Each id as text, followed by the sign that separates it from the next one.
        texts = [f"{i}{sign}".encode() for size, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                 for sign in signs for i in range(size)]
        self.texts = np.array(texts, dtype=object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches; one whose tokens do not give back its bytes is remembered as None."""
        if not stretches:
            return
        data = [s.encode() for s in stretches]
        sides = []
        for ids, tokens in (([e.ids for e in self.a.encode_batch(stretches, add_special_tokens=False)], self.bytes_a),
                            (self.b.encode([s[1:] for s in stretches], num_threads=1), self.bytes_b)):
            whole = [b"".join([tokens[i] for i in line]) == d for line, d in zip(ids, data)]
            ends = np.cumsum([len(line) * 4 for line in ids]).tolist()
            packed = np.fromiter(chain.from_iterable(ids), dtype="<u4").tobytes()
            sides.append([packed[start:end] if ok else None for start, end, ok in zip([0, *ends], ends, whole)])
        self.known.update((s, None if None in pair else pair) for s, pair in zip(stretches, zip(*sides)))

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of each text, with a space before it, by both tokenizers; none where either loses a byte."""
        lines = []
        for text in texts:
            text = f" {text}" if text else ""
            if "\0" in text or text.endswith(" ") or _SPACE_RUN.search(text):
                lines.append(_SPACE_CUT.split(text))
            else:
                lines.append(text.replace(" ", "\0 ").split("\0")[1:])
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        self.known[""] = (b"", b"")
        self._learn(list(set().union(*lines).difference(self.known)))
        known, a, b = self.known, [], []
        for line in lines:
            parts = [known[s] for s in line]
            if None in parts:
                parts = []
            a.append(b"".join([p[0] for p in parts]))
            b.append(b"".join([p[1] for p in parts]))
        return a, b


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """For each token of A, whether its end is also an end of B.

    ``ends_a`` and ``ends_b`` ascend. The tokens of A from ``firsts`` up to
    ``lasts`` form a stretch each, at whose end both tokenizers end. All
    stretches are halved together: each looks for the shared end nearest to
    its middle, and is cut there; one without such an end stays whole.
    """
    cut = np.zeros(len(ends_a), dtype=bool)
    cut[lasts] = True
    low, high = firsts, lasts  # the ends from low up to, but without, high lie inside a stretch
    while len(low):
        some = high > low
        low, high = low[some], high[some]
        middle = (low + high) // 2
        at = np.full(len(low), -1)
        seeking, distance = np.arange(len(low)), 0
        while len(seeking):
            for side in (middle[seeking] - distance, middle[seeking] + distance):
                inside = (side >= low[seeking]) & (side < high[seeking]) & (at[seeking] < 0)
                ends = ends_a[side[inside]]
                match = ends_b[np.searchsorted(ends_b, ends)] == ends
                at[seeking[inside][match]] = side[inside][match]
            distance += 1
            more = (at[seeking] < 0) & ((middle[seeking] - distance >= low[seeking]) | (middle[seeking] + distance < high[seeking]))
            seeking = seeking[more]
        found = at >= 0
        low, high, at = low[found], high[found], at[found]
        cut[at] = True
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
    return cut


def align(encoder: Encoder, texts: list[str | None]) -> dict[str, np.ndarray | list]:
    """Groups and links of a batch of texts.

    ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``digest`` have a value
    for each text. ``links`` are the linked ids, A's in the upper 32 bits, text after text.
    """
    packed_a, packed_b = encoder.encode(texts)
    a, b = (np.frombuffer(b"".join(p), dtype="<u4").astype(np.int64) for p in (packed_a, packed_b))
    n_a, n_b = (np.array([len(p) // 4 for p in packed], dtype=np.int64) for packed in (packed_a, packed_b))
    ends_a, ends_b = np.cumsum(encoder.sizes_a[a]), np.cumsum(encoder.sizes_b[b])
    some = n_a > 0
    after_a, after_b = np.cumsum(n_a), np.cumsum(n_b)
    cut_a = shared_cuts(ends_a, ends_b, (after_a - n_a)[some], after_a[some] - 1)
    shared = np.searchsorted(ends_b, ends_a[cut_a])
    cut_b = np.zeros(len(b), dtype=bool)
    cut_b[shared] = True
    doc_a = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(doc_a[cut_a], minlength=len(texts))
    # In the written form, a group's tokens of A come before its tokens of B.
    group_ends_a, group_ends_b = np.flatnonzero(cut_a) + 1, shared + 1
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], group_ends_b])[group_a]] = a + cut_a * len(encoder.bytes_a)
    order[np.arange(len(b)) + (group_ends_a[group_b] if len(b) else 0)] = 2 * len(encoder.bytes_a) + b + cut_b * len(encoder.bytes_b)
    written, digests, start = encoder.texts[order].tolist(), [], 0
    for end in (after_a + after_b).tolist():
        digests.append(hashlib.sha256(b"".join(written[start:end])[:-1]).hexdigest() if end > start else "")
        start = end
    # A byte at which any token ends closes the overlap of one pair of tokens.
    only_b = np.flatnonzero(~cut_b)
    with_a, with_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b[only_b])
    doc_b = np.repeat(np.arange(len(texts)), n_b)
    link_doc = np.concatenate([doc_a, doc_b[only_b]])
    in_order = np.argsort(link_doc, kind="stable")
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups, "digest": digests,
            "links": np.concatenate([a << 32 | b[with_a], a[with_b] << 32 | b[only_b]])[in_order]}


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_encoders: dict[int, Encoder] = {}  # one per pair of tokenizers, for all tasks that a worker process runs


def _encoder(sent) -> Encoder:
    key = hash(sent.value)
    if key not in _encoders:
        _encoders[key] = Encoder(*sent.value)
    return _encoders[key]


def _runs(rows: Iterator[tuple], limit: int) -> Iterator[list[tuple]]:
    """``rows``, which end with a text, in runs of limited text."""
    run, size = [], 0
    for row in rows:
        if run and size + len(row[-1] or "") > limit:
            yield run
            run, size = [], 0
        run.append(row)
        size += len(row[-1] or "")
    if run:
        yield run


def _align_blocks(sent, id_type: pa.DataType):
    """Aligns blocks. A block gives a row for each document, whose links are numbers of id pairs, and one row with its different pairs."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent)
        rows = ((doc_id.as_py(), text.as_py()) for batch in batches for doc_id, text in zip(*batch.columns))
        for run in _runs(rows, BLOCK_BYTES):
            ids = [doc_id for doc_id, _ in run]
            aligned = [align(encoder, [text for _, text in part]) for part in _runs(run, ALIGNED_BYTES)]
            found = {name: np.concatenate([part[name] for part in aligned]) for name in aligned[0]}
            pairs = found["links"]
            docs = np.repeat(np.arange(len(ids)), found["n_links"])
            order = np.argsort(pairs, kind="stable")  # a pair's documents stay in order
            pairs, docs = pairs[order], docs[order]
            new = np.diff(pairs, prepend=-1) != 0
            firsts = np.flatnonzero(new)
            n_docs = np.add.reduceat(new | (np.diff(docs, prepend=-1) != 0), firsts, dtype=np.int64) if len(firsts) else firsts
            number = np.empty(len(pairs), dtype="<u4")
            number[order] = np.cumsum(new) - 1
            number = number.tobytes()
            ends = (np.cumsum(found["n_links"]) * 4).tolist()
            block = uuid.uuid4().hex
            yield pa.record_batch([
                pa.array([block] * (len(ids) + 1)), pa.array([*ids, None], id_type),
                *[pa.array([*found[name].tolist(), None], pa.int64()) for name in _COUNTS], pa.array([*found["digest"], None]),
                pa.array([number[s:e] for s, e in zip([0, *ends], ends)] + [None], pa.binary()),
                pa.array([None] * len(ids) + [pairs[firsts]], pa.list_(pa.int64())),
                pa.array([None] * len(ids) + [n_docs], pa.list_(pa.int64()))],
                names=["block", "doc_id", *_COUNTS, "groups_sha256", "links", "pairs", "pair_docs"])
    return kernel


def _look_up(id_type: pa.DataType):
    """Adds up the counts of each document's links, for one block."""
    def kernel(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("number")
        n, best = counts["n"].to_numpy(), counts["best"].to_numpy()
        links = [np.frombuffer(x.as_py(), dtype="<u4") for x in docs["links"]]
        return pa.table([
            docs["doc_id"].cast(id_type), *[docs[name] for name in _COUNTS], pa.array([int(best[x].sum()) for x in links], pa.int64()),
            pa.array([int(n[x].sum()) for x in links], pa.int64()), docs["groups_sha256"]],
            names=["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])
    return kernel


def align_documents(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """One row per row of ``docs`` with figures of how both tokenizers' tokens align.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is linked in as many
    documents as any pair of its A id), ``count_sum`` (documents that hold a
    link's id pair, summed over the links) and ``groups_sha256`` (digest of
    the groups, written ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts
    that a tokenizer changes, have no tokens: zeros and an empty digest. Repeated
    rows count as a document each. Rows without ``doc_id`` are treated like all
    others. Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast((byte_level, piece_model))
    id_type = docs.schema["doc_id"].dataType
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    path = scratch_path(spark, "alignment")
    # Written once: the random names of the blocks have to stay the same for everything below.
    docs.select("doc_id", "text").mapInArrow(
        _align_blocks(sent, to_arrow_type(id_type)), f"block string, doc_id {id_type.simpleString()}, {counts}, groups_sha256 string, "
        "links binary, pairs array<long>, pair_docs array<long>").write.parquet(path)
    aligned = spark.read.parquet(path)
    asked = (aligned.filter("pairs is not null").select(F.col("block").alias("asker"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("number", "p"))
             .select("asker", "number", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs")))
    counted = asked.groupBy("pair").agg(F.sum("docs").alias("n"))
    first = F.shiftright("pair", 32)
    # One row per id of the vocabulary.
    most = counted.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    answers = (asked.join(counted, "pair").withColumn("a", first).join(most, "a")
               .select("asker", "number", "n", (F.col("n") == F.col("most")).cast("int").alias("best")))
    rows = aligned.filter("links is not null").drop("pairs", "pair_docs")
    return rows.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        _look_up(to_arrow_type(id_type)), f"doc_id {id_type.simpleString()}, {counts}, n_best long, count_sum long, groups_sha256 string")
