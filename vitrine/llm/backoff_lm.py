"""Language-model scores from a weighted backoff automaton.

Every word, and every longer n-gram that the training documents have at least
``LEAST`` times, is a state. An arc reads a word at its discounted probability;
a state without an arc for the next word falls back to its shorter history, at
a weight that keeps all probabilities summing to one.

Texts are dealt to blocks, and n-grams to parts by their hashes. In each of three
rounds, all blocks send the parts what they know of their n-grams, and each part
adds this up over the corpus and answers every block in the order of its question:

1. which n-grams are seen often enough, by short hashes, so that the many others
   are not sent whole;
2. how often each of these, and each word, is seen in all training documents;
3. the weight of each state's failure, from the arcs that leave it.

A block then has a small automaton of its n-grams, which reads its texts one by one
from left to right: it carries its state from word to word and adds up the log
probabilities of the arcs and failures on its way. No task holds the whole model.

N-grams are known by 64-bit hashes. Among a billion different ones, the chance
that any two share a hash is about 3 %.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import scratch_path, ship_package, write_releasing

ORDER = 3
LEAST = 2
DISCOUNT = 0.75
END = np.uint64(0)  # the token that closes each text
BLOCK_TOKENS = 1 << 20  # tokens of the texts that share an automaton, on average
TOKEN_BYTES = 6  # of a text for each of its tokens, roughly; only the number of blocks depends on it
LONG_WORD = 64  # bytes from which a word is hashed by itself
_STRETCH = 1 << 16  # tokens that a traversal unpacks at a time, so that long texts fit
_NO_ARC = 1.0  # no log probability is above zero
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)
_UNITS = 2.0 ** 48  # sums of probabilities travel as whole numbers of this size, which take fewer bytes
_NONE = np.zeros(0, dtype=np.uint64)
_QUESTION = "block long, part int, ngrams binary, known binary"
_ANSWER = "block long, round int, part int, answer binary, tokens long, words long"


def _mix(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    mixed = hashes * _MIX[0] + more
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_words(words: pa.StringArray) -> np.ndarray:
    """64-bit hashes of words, taken in eight bytes at a time."""
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.zeros(ends[-1] - ends[0] + 8, dtype=np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(words.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))  # the eight bytes from each byte on
    starts, sizes = ends[:-1] - ends[0], np.diff(ends)
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # of the last bytes of a word
    hashes = _mix(sizes.astype(np.uint64), eight[starts] & keep[np.minimum(sizes, 8)])
    for done in range(8, LONG_WORD, 8):
        rest = np.flatnonzero(sizes > done)
        hashes[rest] = _mix(hashes[rest], eight[starts[rest] + done] & keep[np.minimum(sizes[rest] - done, 8)])
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:starts[i] + sizes[i]], digest_size=8).digest(), "little")
    return hashes


def _find(ngrams: np.ndarray, states: np.ndarray) -> np.ndarray:
    """The place of each n-gram in ``states``, which are in order; their number for those that are not there."""
    order = np.argsort(ngrams)  # neighbours are found much faster one after the other
    ordered = ngrams[order]
    at = np.searchsorted(states, ordered)
    at[np.append(states, END)[at] != ordered] = len(states)
    found = np.empty_like(at)
    found[order] = at
    return found


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the counts: a fixed seventh of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _planes(values: np.ndarray) -> bytes:
    """First the first byte of each value, then the second of each and so on: small numbers leave long runs of zeros."""
    return np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(_planes(values), 1)


def _unpack(packed: list[bytes], dtype: type, rows: int = 1) -> np.ndarray:
    """What ``_pack`` took: one array, or several ``rows`` of a matrix."""
    found = np.concatenate([np.zeros((rows, 0), dtype), *(_values(zlib.decompress(part), dtype).reshape(rows, -1) for part in packed)], axis=1)
    return found if rows > 1 else found[0]


class _Block:
    """The n-grams of a block's texts, and what the rounds so far have answered about them."""

    def __init__(self, texts: pa.Table, answers: pa.Table, order: int):
        self.block, self.order, self.longer = texts["block"][0].as_py(), order, range(2, order + 1)
        # The same words as ``byte_words`` finds.
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts["text"], "").combine_chunks()))
        words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        sizes = np.bincount(text_of[real], minlength=len(texts)) + 1
        self.stops = np.cumsum(sizes)
        tokens = np.full(self.stops[-1], END, dtype=np.uint64)
        inner = np.ones(len(tokens), dtype=bool)
        inner[self.stops - 1] = False
        tokens[inner] = hash_words(words)[real]
        self.trained = np.repeat(~texts["held_out"].to_numpy(), sizes)
        # Entry i of each length is the n-gram that begins at token i; ``within`` tells those that lie in one text.
        self.ngrams, self.within = [tokens], [np.ones(len(tokens), dtype=bool)]
        for length in range(2, order + 1):
            self.ngrams.append(_mix(self.ngrams[-1][:-1], tokens[length - 1:]))
            self.within.append(self.within[-1][:-1] & inner[length - 2:len(tokens) - 1])
        rounds, parts, packed = (answers[name].to_pylist() for name in ("round", "part", "answer"))
        self.answers = {r: [packed[i] for i in sorted(range(len(parts)), key=parts.__getitem__) if rounds[i] == r] for r in set(rounds)}

    def distinct(self, *lengths: int) -> np.ndarray:
        """The different n-grams of these lengths, in order."""
        found = np.sort(np.concatenate([_NONE, *(self.ngrams[k - 1][self.within[k - 1]] for k in lengths)]))
        return found[np.diff(found, prepend=~found[:1]) != 0]

    def counted(self, *lengths: int) -> tuple[np.ndarray, np.ndarray]:
        """The same, and how often the block's training texts have each of them."""
        ngrams, n = np.unique(np.concatenate([_NONE, *(self.ngrams[k - 1][self.within[k - 1]] for k in lengths)]), return_counts=True)
        kept_out = (self.ngrams[k - 1][self.within[k - 1] & ~self.trained[:len(self.within[k - 1])]] for k in lengths)
        other, n_other = np.unique(np.concatenate([_NONE, *kept_out]), return_counts=True)
        n[np.searchsorted(ngrams, other)] -= n_other
        return ngrams, n

    def candidates(self, counted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Words, and longer n-grams that the first round has kept, in order; whether they are words; their counts here."""
        if counted:
            (words, n_words), (longer, n_longer) = self.counted(1), self.counted(*self.longer)
        else:
            words, longer = self.distinct(1), self.distinct(*self.longer)
        kept = _unpack(self.answers.get(1, []), np.bool_)
        ngrams = np.concatenate([words, longer[kept]])
        order = np.argsort(ngrams)
        n = np.concatenate([n_words, n_longer[kept]])[order] if counted else None
        return ngrams[order], order < len(words), n

    def build(self, least: int, total: int, distinct: int) -> None:
        """The states and arcs that the block's texts can reach."""
        ngrams, is_word, _ = self.candidates()
        answer = _unpack(self.answers.get(2, []), np.int64)
        known = answer >> 1 >= np.where(is_word, 1, least)
        self.states, self.n, self.owned = ngrams[known], answer[known] >> 1, (answer[known] & 1).astype(bool)
        # Which state each n-gram is; the last entry stands for all that the model lacks.
        none = len(self.states)
        self.at = []
        for ngrams, within in zip(self.ngrams, self.within):
            # An n-gram is seen no more often than its parts.
            possible = within if not self.at else within & (self.at[-1][:-1] < none) & (self.at[-1][1:] < none)
            self.at.append(np.full(len(ngrams), none))
            self.at[-1][possible] = _find(ngrams[possible], self.states)
        self.log_prob = np.full(none + 1, _NO_ARC)
        self.length = np.zeros(none + 1, dtype=np.int8)
        self.history, self.shorter = np.full((2, none + 1), none)
        for length, at in enumerate(self.at, 1):
            self.length[at] = length
            if length > 1:
                self.history[at], self.shorter[at] = self.at[length - 2][:-1], self.at[length - 2][1:]
        self.length[none] = 0
        words, arcs = np.flatnonzero(self.length == 1), np.flatnonzero(self.length > 1)
        self.log_prob[words] = np.log10(self.n[words] + 1) - math.log10(total + distinct + 1)
        self.log_prob[arcs] = np.log10((self.n[arcs] - DISCOUNT) / self.n[self.history[arcs]])
        # One block speaks for each state and arc; a text fails in a state that has no arc for its next word.
        self.fails = np.zeros(none + 1, dtype=bool)
        for at, longer, within in zip(self.at, self.at[1:], self.within[1:]):
            self.fails[at[:-1][within & (longer == none)]] = True
        self.own_arcs = np.flatnonzero((self.length[:-1] > 1) & self.owned)
        asked = self.fails[:-1] | self.owned
        asked[self.history[self.own_arcs]] = True
        # No state is seen less often than its arcs.
        self.inner = np.flatnonzero(asked & (self.length[:-1] < self.order) & (self.n >= least))

    def questions(self, parts: int, ngrams: np.ndarray, known: np.ndarray, short: bool = False) -> pa.Table:
        """``ngrams``, which are in order, and what is ``known`` of each, dealt to the parts."""
        edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
        cuts = [0, *np.searchsorted(ngrams, edges).tolist(), len(ngrams)]
        # The 32 bits that tell most about a part's n-grams are those after the ones that its n-grams share.
        sent = (ngrams >> np.uint64(max(33 - parts.bit_length(), 0))).astype(np.uint32) if short else ngrams
        # Steps between neighbours are smaller than the hashes, and Spark compresses them better.
        rows = [(part, _planes(np.diff(sent[a:b], prepend=sent.dtype.type(0))), _pack(known[..., a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        part, sent, known = zip(*rows) if rows else ((), (), ())
        return pa.table({"block": pa.array([self.block] * len(rows), pa.int64()), "part": pa.array(part, pa.int32()),
                         "ngrams": pa.array(sent, pa.binary()), "known": pa.array(known, pa.binary())})


def _answers(number: int, asked: pa.Table, dtype: type, known: type, rows: int, add_up: Callable) -> pa.Table:
    """Answers a part's questions; ``add_up`` turns all n-grams and what is known of them into answers, tokens and words."""
    sent = asked["ngrams"].to_pylist()
    ngrams = np.concatenate([np.cumsum(_values(steps, dtype), dtype=dtype) for steps in sent])
    found, tokens, words = add_up(ngrams, _unpack(asked["known"].to_pylist(), known, rows))
    cuts = np.cumsum([len(s) // np.dtype(dtype).itemsize for s in sent])
    rest = [0] * (len(sent) - 1)
    return pa.table({"block": asked["block"], "round": pa.array([number] * len(sent), pa.int32()), "part": asked["part"],
                     "answer": pa.array([_pack(part) for part in np.split(found, cuts[:-1])], pa.binary()),
                     "tokens": pa.array([tokens, *rest], pa.int64()), "words": pa.array([words, *rest], pa.int64())})


def _often(least: int):
    def add_up(ngrams: np.ndarray, known: np.ndarray):
        _, which = np.unique(ngrams, return_inverse=True)
        return (np.bincount(which, known) >= least)[which], 0, 0
    return add_up


def _totals(ngrams: np.ndarray, known: np.ndarray):
    """Twice the count of each n-gram, and one more for the first block that has it."""
    different, which = np.unique(ngrams, return_inverse=True)
    first = np.zeros(len(different), dtype=np.int64)
    first[which[::-1]] = np.arange(len(ngrams))[::-1]
    n = np.bincount(which, known >> 1).astype(np.int64)
    found = n[which] << 1
    found[first] += 1
    words = n[(known[first] & 1).astype(bool)]
    return found, int(words.sum()), int((words > 0).sum())


def _failures(ngrams: np.ndarray, known: np.ndarray):
    _, which = np.unique(ngrams, return_inverse=True)
    n, seen, arcs, lower = (np.bincount(which, row) for row in (known[0] >> 1, *known[1:]))
    taken, lower = (seen - DISCOUNT * arcs) / np.maximum(n, 1), lower / _UNITS
    # What the arcs leave over goes to the words that have none.
    weight = np.log10(np.maximum(1 - taken, 1e-12) / np.maximum(1 - lower, 1e-12))
    return np.where(known[0] & 1, np.where(arcs > 0, weight, 0.0)[which], 0.0), 0, 0


def _traverse(block: _Block, unknown: float) -> list[tuple[int, int, float, float]]:
    """For each text the number of tokens and of known ones, and the log probability by words alone and by the traversal."""
    none, order = len(block.states), block.order
    failure = np.zeros(none + 1)
    failure[block.inner] = _unpack(block.answers.get(3, []), np.float64)
    # Row k: the n-gram of k + 1 words that ends at each token.
    ends = np.full((order, len(block.at[0])), none)
    for k, at in enumerate(block.at):
        ends[k, k:] = at
    alone = block.log_prob[ends[0]]
    known = alone != _NO_ARC
    alone[~known] = unknown
    # A state has an arc for the next word if the two together are no longer than this.
    reach = (ends < none).sum(axis=0)
    step = np.where(known, block.log_prob[ends[np.maximum(reach, 1) - 1, np.arange(len(reach))]], unknown)
    scores = []
    for begin, stop in zip([0, *block.stops[:-1].tolist()], block.stops.tolist()):
        total, held = 0.0, 0  # the state is the history of the last ``held`` words
        for start in range(begin, stop, _STRETCH):
            end = min(start + _STRETCH, stop)
            # The first token of a text has none before it, and no state to fall back from.
            failures = failure[ends[:order - 1, max(start - 1, 0):end - 1]].tolist()
            for at, longest, log_prob in zip(range(0 if start else -1, end - start), reach[start:end].tolist(), step[start:end].tolist()):
                while held and held >= longest:
                    held -= 1
                    total += failures[held][at]
                total += log_prob
                held = longest if longest < order else order - 1
        scores.append((stop - begin, int(known[begin:stop].sum()), float(alone[begin:stop].sum()), total))
    return scores


def score_documents(docs: DataFrame, order: int = ORDER, least: int = LEAST, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per row of ``docs`` with its log10 probabilities under the unigram and the backoff model.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the training documents have), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score`` (the automaton). Null and
    empty texts are the end token alone. Rows without ``doc_id`` are trained
    on; repeated rows count and are scored each for itself. Without any
    training document all counts are zero. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (block_tokens * TOKEN_BYTES) + 1
    # A text's block follows from its content, so a task that runs again finds the same one.
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    folder = scratch_path(spark, "language-model")

    def with_answers(answers: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(kernel, schema)

    def ask(number: int, answers: DataFrame, question: Callable, dtype: type, known: type, add_up: Callable, rows: int = 1) -> DataFrame:
        asked = with_answers(answers, lambda t, a: question(_Block(t, a, order)), _QUESTION)
        path = f"{folder}/round={number}"
        write_releasing(asked.groupBy("part").applyInArrow(lambda part: _answers(number, part, dtype, known, rows, add_up), _ANSWER), path)
        return answers.unionByName(spark.read.schema(_ANSWER).parquet(path))

    small = np.min_scalar_type(least)

    def often(block: _Block) -> pa.Table:
        ngrams, n = block.counted(*block.longer)
        return block.questions(blocks, ngrams, np.minimum(n, least).astype(small), short=True)

    def totals(block: _Block) -> pa.Table:
        ngrams, is_word, n = block.candidates(counted=True)
        return block.questions(blocks, ngrams, n << 1 | is_word)

    answers = ask(1, spark.createDataFrame([], _ANSWER), often, np.uint32, small, _often(least))
    answers = ask(2, answers, totals, np.uint64, np.int64, _totals)
    total, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def failures(block: _Block) -> pa.Table:
        block.build(least, total, distinct)
        arcs, states = block.own_arcs, len(block.states)
        history = block.history[arcs]
        lower = np.bincount(history, 10 ** block.log_prob[block.shorter[arcs]], states)
        known = np.stack([block.n * block.owned << 1 | block.fails[:-1], np.bincount(history, block.n[arcs], states), np.bincount(history, minlength=states),
                          np.rint(lower * _UNITS)]).astype(np.int64)
        return block.questions(blocks, block.states[block.inner], known[:, block.inner])

    answers = ask(3, answers, failures, np.uint64, np.int64, _failures, rows=4)

    def score(found: pa.Table, answered: pa.Table) -> pa.Table:
        block = _Block(found, answered, order)
        block.build(least, total, distinct)
        n_tokens, n_known, base, scores = zip(*_traverse(block, -math.log10(total + distinct + 1)))
        return pa.table({"doc_id": found["doc_id"], "held_out": found["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([total] * len(found), pa.int64()),
                         "base_score": pa.array(base), "score": pa.array(scores)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_answers(answers, score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double")
