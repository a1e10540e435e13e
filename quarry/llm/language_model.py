"""Log-probabilities of texts under a word trigram model of the corpus itself.

The model is a weighted backoff automaton.  Its states are the contexts seen in
training: the root, every word, and every pair of neighbours; each text begins
in a start state.  A state has an arc for each word seen after its context,
which leads to the state of the last two words, and one failure arc to the
context without its first word.  With ``c`` the training counts, ``m`` the
smoothing mass and ``p'`` the probability in the state that failure leads to,
the weights are

    arc      (c(context, w) + m p'(w)) / (c(context) + m)
    failure  m / (c(context) + m)
    root     (c(w) + 1/2) / (N + (V + 1) / 2)

so every state's probabilities sum to one.  A text is read once from left to
right: where the state has no arc for the next word, failure arcs are followed
until one has, and the weights on the way add up.  The automaton covers all
training texts and grows with them: no task holds it whole.  Each block of
documents gets the counts of the states and arcs its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import add_up, corpus_totals, count_over_corpus, stored_bytes, unpack, write_blocks
from quarry.llm.words import hash_words, mix
from quarry.session import job_dir

SMOOTHING_MASS = 20.0
BLOCK_BYTES = 4 << 20
TOKENS_AT_ONCE = 1 << 16
# States; from FIRST_KEY on come the keys of a block, then its pairs.  UNUSED is never entered.
ROOT, BEGIN, UNUSED, FIRST_KEY = range(4)
END, START = np.uint64(0x51ED270B0A1E39C2), np.uint64(0x2545F4914F6CDD1D)
ONE = np.uint64(1)


class Tokens(NamedTuple):
    """All tokens of a block; text ``i`` holds ``first[i]:first[i + 1]`` and ends with END.

    ``pairs`` and ``triples`` are the runs of two and three tokens that end at each one.
    """

    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray
    first: np.ndarray


def _followed_by(context: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + words)


def tokens(column: pa.Array) -> Tokens:
    """Words have even hashes; START stands before each text."""
    hashes, first = hash_words(column)
    rows = np.arange(len(first))
    words = np.full(len(hashes) + len(first) - 1, END)
    is_word = np.ones(len(words), bool)
    is_word[first[1:] + rows[:-1]] = False
    words[is_word] = hashes
    words &= ~ONE
    first = first + rows
    before = np.roll(words, 1)
    before[first[:-1]] = START
    pairs = _followed_by(before, words)
    triples = _followed_by(np.roll(pairs, 1), words)
    triples[first[:-1]] = pairs[first[:-1]]  # a text's first token ends no run of three
    return Tokens(words, pairs, triples, first)


def run_mask(n_bytes: int) -> np.uint64:
    """The leading bits that tell apart all runs in ``n_bytes`` of text.

    With 20 bits more than the corpus needs to number its bytes, an unseen run
    is taken for a seen one in less than one of a million cases; fewer bits
    take less space in the exchange.  Words always keep all of theirs.
    """
    return np.uint64((1 << 64) - (1 << max(64 - 20 - n_bytes.bit_length(), 1)))


def _occurrences(batch: pa.RecordBatch, mask: np.uint64) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Tokens, the key of each word, pair and triple, and whether it counts for training."""
    found = tokens(batch.column("text"))
    learn = np.asarray(batch.column("learn").to_pylist(), bool)
    learn = np.repeat(learn, np.diff(found.first)).astype(np.int64)
    of_three = learn.copy()
    of_three[found.first[:-1]] = 0
    runs = np.concatenate([found.pairs, found.triples]) & mask | ONE
    return found, np.concatenate([found.words, runs]), np.concatenate([learn, learn, of_three])


class Automaton:
    """The states and arcs that some neighbouring tokens of a block can reach.

    Arrays have one entry per token.  ``word`` and ``pair`` are the states it
    can lead to, ``context`` those of the one and the two tokens before it.
    ``n_word``, ``n_run`` and ``n_context`` count the token, the runs of two
    and three it ends, and the contexts; ``root`` is its smoothed frequency.
    """

    def __init__(self, word, pair, context, n_word, n_run, n_context, root, mass, n_states):
        # Numbers in flat lists, not tuples: the garbage collector has nothing to follow.
        self.n_states = n_states
        self.arcs: dict[int, int] = {}
        self.failures: dict[int, int] = {}
        self.weights: list[float] = []
        self.targets: list[int] = []
        chances = [root]
        for n_longer, n_state in zip(n_run, n_context):
            chances.append((n_longer + mass * chances[-1]) / (n_state + mass))
        # A token needs the arc of its longest known run, and the failure arcs down to it.
        left = np.arange(len(word))
        for k in reversed(range(len(context))):
            state, seen = context[k][left], n_run[k][left] > 0
            at = left[seen]
            self._add(self.arcs, state[seen] * n_states + word[at], chances[k + 1][at], pair[at])
            left = left[~seen]
            lower = context[k - 1][left] if k else np.full(len(left), ROOT)
            self._add(self.failures, state[~seen], mass / (n_context[k][left] + mass), lower)
        self._add(self.arcs, ROOT * n_states + word[left], root[left], np.where(n_word > 0, word, ROOT)[left])

    def _add(self, to: dict[int, int], key: np.ndarray, weight: np.ndarray, target: np.ndarray) -> None:
        to.update(zip(key.tolist(), range(len(self.weights), len(self.weights) + len(key))))
        self.weights += np.log10(weight).tolist()
        self.targets += target.tolist()

    def read(self, words: list[int], state: int) -> tuple[float, int]:
        """Summed log10 weights of the arcs taken from ``state``, and the state reached."""
        arc_from, failures, n_states = self.arcs.get, self.failures, self.n_states
        weights, targets = self.weights, self.targets
        total = 0.0
        for word in words:
            arc = arc_from(state * n_states + word)
            while arc is None:
                failure = failures[state]
                total += weights[failure]
                state = targets[failure]
                arc = arc_from(state * n_states + word)
            total += weights[arc]
            state = targets[arc]
        return total, state


def _before(values: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """Each token's predecessor's value; ``at_start`` for the first token of a text."""
    out = np.roll(values, 1)
    out[first[:-1]] = at_start
    return out


def _read_texts(
    first: np.ndarray, pairs: np.ndarray, place: np.ndarray, totals: np.ndarray, n_texts: int, root: np.ndarray, mass: float
) -> np.ndarray:
    """Log10 probability of each text of a block, read from left to right.

    The automaton is laid out for some tokens at a time; the state is carried
    on, also within a text longer than that.  States of two words are told apart
    by the whole hashes in ``pairs``, as two of them may share a shortened key.
    """
    word = np.split(place, 3)[0] + FIRST_KEY
    n_states = FIRST_KEY + len(totals) + len(pairs)
    pair = np.unique(pairs, return_inverse=True)[1] + FIRST_KEY + len(totals)
    n_word, n_pair, n_triple = np.split(totals[place], 3)
    n_triple[first[:-1]] = 0
    # Before a text's second token stand START and one word; before its first only START.
    one, two = _before(word, first, BEGIN), _before(pair, first, UNUSED)
    n_one = _before(n_word, first, n_texts)
    # Shortened keys can take an unseen run for a seen one.  Its shorter runs were
    # seen too, or reading would never come to the state that its arc leaves from.
    n_pair[(n_word == 0) | (n_one == 0)] = 0
    n_two = _before(n_pair, first, 0)
    n_triple[(n_pair == 0) | (n_two == 0)] = 0
    scores = np.zeros(len(first) - 1)
    state = BEGIN
    for at in range(0, len(word), TOKENS_AT_ONCE):
        upto = min(at + TOKENS_AT_ONCE, len(word))
        part = slice(at, upto)
        automaton = Automaton(
            word[part], pair[part], (one[part], two[part]), n_word[part], (n_pair[part], n_triple[part]),
            (n_one[part], n_two[part]), root[part], mass, n_states,
        )
        words = word[part].tolist()
        text = int(np.searchsorted(first, at, "right")) - 1
        begin = at
        while begin < upto:
            end = min(int(first[text + 1]), upto)
            weight, state = automaton.read(words[begin - at : end - at], BEGIN if begin == first[text] else state)
            scores[text] += weight
            begin, text = end, text + 1
    return scores


def score_texts(docs: DataFrame, mass: float = SMOOTHING_MASS) -> DataFrame:
    """Score every text under a model learnt from the rows marked ``learn``.

    ``docs`` has ``id``, ``text`` and boolean ``learn``; NULL counts as false
    and a NULL text is empty.  Words are runs of non-blank characters with
    A-Z folded; each text closes with one end token.  Returns, per row,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``unigram_score`` (the root alone) and ``score``, both log10
    probabilities of the whole text.  Repeated rows count as often as they
    occur; without training rows every probability comes from smoothing.
    """
    folder = job_dir(docs.sparkSession, "language_model")
    slim = docs.select("id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))

    def keys(batch: pa.RecordBatch):
        _, own, learn = _occurrences(batch, mask)
        return add_up(own, learn)[0]

    def vocabulary(keys: np.ndarray, totals: np.ndarray) -> list[int]:
        words = totals[(keys & ONE) == 0]
        ends = totals[keys == END & ~ONE]
        return [int(words.sum()), int((words > 0).sum()), int(ends.sum())]

    blocks = write_blocks(slim, f"{folder}/blocks", BLOCK_BYTES)
    mask = run_mask(stored_bytes(blocks))
    counted, sums = count_over_corpus(blocks, keys, f"{folder}/counts", vocabulary)
    n_train, n_distinct, n_texts = sums or [0, 0, 0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in batches:
            for i in range(len(packed)):
                row = packed.slice(i, 1).to_pylist()[0]
                batch = unpack(row["rows"])
                found, own, learn = _occurrences(batch, mask)
                place, totals = add_up(own, learn)[1], corpus_totals(row)
                word_count = totals[place[: len(found.words)]]
                root = (word_count + 0.5) / (n_train + 0.5 * (n_distinct + 1))
                starts = found.first[:-1]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id"),
                        "n_tokens": np.diff(found.first),
                        "n_known": np.add.reduceat((word_count > 0).astype(np.int64), starts),
                        "train_tokens": np.full(len(starts), n_train, np.int64),
                        "unigram_score": np.add.reduceat(np.log10(root), starts),
                        "score": _read_texts(found.first, found.pairs, place, totals, n_texts, root, mass),
                    }
                )

    kind = slim.schema["id"].dataType.simpleString()
    return counted.mapInArrow(
        score,
        f"id {kind}, n_tokens long, n_known long, train_tokens long, unigram_score double, score double",
    )
