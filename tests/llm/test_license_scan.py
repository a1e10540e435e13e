"""License phrases and notices against plain searches."""

from __future__ import annotations

import random
import re

from quarry.llm.license_scan import SuffixAutomaton, scan_licenses
from quarry.llm.license_texts import PHRASES, TEMPLATES

SCHEMA = "doc_id long, text string, id string, notices int"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matching_statistics_are_the_longest_known_suffixes():
    rng = random.Random(3)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randint(0, 12))] for _ in range(3)]
        words = [rng.randrange(4) for _ in range(20)]
        known = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a, len(t) + 1)} | {()}
        automaton = SuffixAutomaton(texts, 1)
        for end, (state, length) in enumerate(automaton.stream(words), 1):
            assert length == max(k for k in range(end + 1) if tuple(words[end - k : end]) in known)
            suffix = words[end - length : end]
            places = {(i, b) for i, t in enumerate(texts) for b in range(length, len(t) + 1) if length and t[b - length : b] == suffix}
            assert set(automaton.places[state]) == places or not length


def test_phrases_stand_at_every_place_a_plain_search_finds(spark):
    rng = random.Random(5)
    bits = ["CC BY", "cc-by", "General Public License", "all rights", "reserved", "ALL RIGHTS RESERVED.", "cc", "by", "é", "other words", "public license"]
    texts = [None, "", "...", *(" ".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(300)), "all rights reserved " * 30_000]
    got = {r.id: r for r in scan_licenses(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = _words(text)
        want = {
            (label, at, at + len(_words(phrase)))
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(_words(phrase))] == _words(phrase)
        }
        assert got[i].n_words == len(words)
        assert len(got[i].phrases) == len(want) and {tuple(p) for p in got[i].phrases} == want


def test_edited_and_cut_notices_are_found_once(spark):
    notices = {i: (label, text) for i, (label, text) in enumerate(TEMPLATES) if len(text) > 200}
    rows = []
    for i, (_, text) in notices.items():
        words = text.split()
        edited = [*words[:12], "(made", "up)", *words[12:-8]]
        rows.append((i, "Some file\n# " + "\n# ".join(edited) + "\nrest of the file", "x", 0))
    rows += [(100, "The license for this shop is above the door; software is a different thing.", "x", 0), (None, TEMPLATES[0][1], "x", 0)]
    got = {r.id: r.notices for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (label, _) in notices.items():
        assert [n.label for n in got[i]] == [label]
        assert got[i][0].start == 2 and 0.7 <= got[i][0].share < 1
    assert got[100] == [] and [n.label for n in got[None]] == ["mit"]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
