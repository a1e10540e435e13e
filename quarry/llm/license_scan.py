"""Find license notices in texts with one automaton of all license wordings.

The automaton is a generalised suffix automaton over words: its states stand
for all word sequences that occur in any template.  A text streams through it
once.  After each word the automaton knows the longest suffix read so far that
some template contains (the matching statistics), so edited, cut or re-wrapped
notices still give long matches.  Matches that follow each other in the same
order as in a template are chained into one span, which counts when it covers
enough of the template.  Only stretches of neighbouring words that are also
neighbours in a template enter the automaton; no match can leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import split_rows
from quarry.llm.license_texts import PHRASES, TEMPLATES
from quarry.llm.words import NOT_ALPHANUMERIC, distinct, hash_words

MIN_MATCH = 4
MIN_SHARE = 0.7
MAX_GAP = 20
MAX_TEMPLATE_WORDS = 200_000

_PLACE = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_PHRASES = pa.list_(pa.struct(_PLACE))
_NOTICES = pa.list_(pa.struct([*_PLACE, ("share", pa.float64())]))


class SuffixAutomaton:
    """All word sequences that occur in ``texts`` (lists of word numbers)."""

    def __init__(self, texts: list[list[int]], min_match: int):
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.places = self._places(texts, min_match)

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.arcs.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.arcs) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of an arc, cloned first where it also stands for longer sequences."""
        target = self.arcs[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.arcs[last]:
            self.arcs[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _places(self, texts: list[list[int]], min_match: int) -> list[list[tuple[int, int]]]:
        """``(text, end)`` of every occurrence of each state's sequences of ``min_match`` words or more."""
        places: list[list[tuple[int, int]]] = [[] for _ in self.arcs]
        for number, text in enumerate(texts):
            state = 0
            for end, word in enumerate(text, 1):
                state = self.arcs[state][word]
                places[state].append((number, end))
        for state in sorted(range(1, len(places)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= min_match:
                places[self.link[state]] += places[state]
        return places

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest suffix that occurs in a text."""
        state = length = 0
        for word in words:
            while state and word not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.arcs[state]:
                state, length = self.arcs[state][word], length + 1
            yield state, length


class LicenseScanner:
    """The automaton with its vocabulary, phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], min_match: int, min_share: float, max_gap: int):
        wordings = [*phrases, *(text for _, text in templates)]
        hashes, first = hash_words(pa.array(wordings, pa.string()), NOT_ALPHANUMERIC)
        if len(hashes) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"license wordings have {len(hashes)} words, more than {MAX_TEMPLATE_WORDS}")
        self.vocabulary = distinct(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes)
        texts = [numbers[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        self.sizes = [len(text) for text in texts]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        self.min_match, self.min_share, self.max_gap = min_match, min_share, max_gap
        follows = [x * len(self.vocabulary) + y for text in texts for x, y in zip(text, text[1:])]
        self.neighbours = np.unique(np.array(follows, np.int64))
        self.single_words = any(size == 1 for size in self.sizes[: self.n_phrases]) or min_match == 1
        self.automaton = SuffixAutomaton(texts, min_match)
        self.phrases_at = self._phrases_at(texts)

    def _phrases_at(self, texts: list[list[int]]) -> list[tuple[int, ...]]:
        """Phrases that every long enough match in a state ends with."""
        own: dict[int, list[int]] = {}
        for number, text in enumerate(texts[: self.n_phrases]):
            state = 0
            for word in text:
                state = self.automaton.arcs[state][word]
            if text:
                own.setdefault(state, []).append(number)
        found: list[tuple[int, ...]] = [()] * len(self.automaton.arcs)
        for state in sorted(range(1, len(found)), key=self.automaton.length.__getitem__):
            found[state] = (*found[self.automaton.link[state]], *own.get(state, ()))
        return found

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, and start and end of all stretches that can hold a match, never across texts."""
        none = np.zeros(0, np.int64)
        if not len(hashes) or not len(self.vocabulary):
            return none, none, none
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == hashes
        joined = np.zeros(len(hashes) + 1, bool)  # whether a word continues the one before it
        follows = numbers[:-1] * len(self.vocabulary) + numbers[1:]
        joined[1:-1] = known[:-1] & known[1:] & np.isin(follows, self.neighbours)
        joined[first] = False
        alone = known if self.single_words else np.zeros(len(known), bool)
        starts = np.flatnonzero(~joined[:-1] & (joined[1:] | alone))
        ends = np.flatnonzero(~joined[1:] & (joined[:-1] | alone)) + 1
        return numbers, starts, ends

    def scan(self, words: list[int], offset: int, phrases: list[dict], pieces: dict[int, list]) -> None:
        """Add the phrases of one stretch, and its longest matches by template."""
        before = (0, 0)
        for end, (state, length) in enumerate([*self.automaton.stream(words), (0, 0)], offset + 1):
            for number in self.phrases_at[state]:
                if self.sizes[number] <= length:
                    phrases.append({"label": self.labels[number], "start": end - self.sizes[number], "end": end})
            if before[1] >= self.min_match and length != before[1] + 1:
                for number, upto in self.automaton.places[before[0]]:
                    if number >= self.n_phrases:
                        pieces.setdefault(number, []).append((end - 1 - before[1], end - 1, upto))
            before = state, length

    def notices(self, pieces: dict[int, list]) -> list[dict]:
        """Spans that cover enough of a template; of overlapping ones the longest."""
        spans = []
        for number, matches in pieces.items():
            chains: list[tuple[int, int, int, int]] = []  # end in the text, end in the template, start, words covered
            for start, end, upto in sorted(matches):
                chains = [c for c in chains if c[0] + self.max_gap >= start]
                best = (end, upto, start, end - start)
                for at, reached, begun, covered in chains:
                    gain = min(end - start, end - at, upto - reached)
                    if gain > 0 and covered + gain > best[3]:
                        best = (end, upto, begun, covered + gain)
                chains.append(best)
                if best[3] >= self.min_share * self.sizes[number]:
                    spans.append((best[3], best[2], end, number))
        taken: list[dict] = []
        covered = np.zeros(max((s[2] for s in spans), default=0), bool)
        for words, start, end, number in sorted(spans, key=lambda s: (-s[0], s[0] - self.sizes[s[3]], s[1], s[3])):
            if not covered[start:end].any():
                covered[start:end] = True
                taken.append({"label": self.labels[number], "start": start, "end": end, "share": words / self.sizes[number]})
        return sorted(taken, key=lambda s: s["start"])


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    min_match: int = MIN_MATCH,
    min_share: float = MIN_SHARE,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Where every text holds license phrases and notices.

    ``phrases`` maps wordings that must occur whole to labels; ``templates``
    are ``(label, wording)`` pairs, found when matches of ``min_match`` words or
    more, at most ``max_gap`` words apart, cover ``min_share`` of the wording.

    Returns one row per input row: ``id``, ``n_words``, ``phrases`` (structs of
    ``label``, ``start``, ``end`` in words, end exclusive; all places, also
    overlapping ones) and ``notices`` (the same with ``share``, the part of the
    template found; they never overlap).  Words are runs of letters, digits and
    non-ASCII characters, A-Z folded.  NULL and wordless texts hold nothing.
    Repeated rows and ids are treated each on their own; other columns are
    ignored.  The wordings travel with every task, so more than
    ``MAX_TEMPLATE_WORDS`` words of them raise ``ValueError``.
    """
    scanner = LicenseScanner(phrases, templates, min_match, min_share, max_gap)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in split_rows(whole)):
            hashes, first = hash_words(batch.column("text"), NOT_ALPHANUMERIC)
            numbers, starts, ends = scanner.stretches(hashes, first)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            pieces: dict[int, dict[int, list]] = {}
            rows = np.searchsorted(first, starts, "right") - 1
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
                scanner.scan(numbers[start:end].tolist(), start - int(first[row]), found[row], pieces.setdefault(row, {}))
            notices = [scanner.notices(pieces[row]) if pieces.get(row) else [] for row in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first), pa.int64()), pa.array(found, _PHRASES), pa.array(notices, _NOTICES)],
                ["id", "n_words", "phrases", "notices"],
            )

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    place = "label: string, start: long, end: long"
    return slim.mapInArrow(
        search, f"id {kind}, n_words long, phrases array<struct<{place}>>, notices array<struct<{place}, share: double>>"
    )
