"""Near-duplicate groups and repeated passages equal brute force."""

from __future__ import annotations

import random
import re

from cohortlens.llm import near_duplicates, repeated_passages
from cohortlens.llm.components import components
from tests.llm.conftest import sentence, table


def shingle_set(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_groups(texts: dict) -> dict:
    group = {i: i for i in texts}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_odd_rows(odd, odd_texts):
    got = near_duplicates.group(odd).collect()
    groups = brute_groups({i: t for i, t in odd_texts if i is not None})
    assert len(got) == len(odd_texts)
    for r in got:
        assert r.component_id == (None if r.doc_id is None else groups[r.doc_id])
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)
    one = near_duplicates.keep_one(odd)
    assert one.columns == odd.columns
    assert sorted(str(r.doc_id) for r in one.collect()) == sorted(str(i) for i in [None, *set(groups.values())])


def test_family_of_edited_copies(spark):
    """Copies with one to three changed words: many pairs lie just around the threshold."""
    pick, base = random.Random(7), sentence(11, 120).split()
    texts = {0: " ".join(base)}
    for i in range(1, 260):
        words = list(base)
        for _ in range(pick.randint(1, 4)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
        texts[i] = " ".join(words)
    got = near_duplicates.group(table(spark, list(texts.items()))).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_groups(texts)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def brute_cuts(texts: list) -> dict:
    first: dict[bytes, int] = {}
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 49 if i is not None else 0):
            window = data[at : at + 50]
            first[window] = min(first.get(window, i), i)
    kept = {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49 if i is not None else 0):
            if first[data[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept[i] = bytes(b for b, cut in zip(data, gone, strict=True) if not cut)
    return kept


def test_passages(spark, odd_texts):
    shared = "Ünïcödé passage that many texts hold, word for word, without a change."
    texts = [
        *[(i, t if t is None else t[:3000]) for i, t in odd_texts],
        *[(20 + i, sentence(50 + i, 10) + shared[i : 70 - i] + sentence(80 + i, 10)) for i in range(12)],
        (40, shared + shared),
    ]
    docs = table(spark, texts)
    got = repeated_passages.remove_repeats(docs).collect()
    want = brute_cuts(texts)
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted((str(i), want[i]) for i, _ in texts)
    cut = repeated_passages.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in cut.collect()} == {i: k.decode("utf-8", "ignore") for i, k in want.items()}


def test_frequent_passages_and_a_full_map(spark, monkeypatch):
    """The same cuts if frequent anchors are dealt over groups and the map of shared anchors doesn't suffice."""
    shared, again = sentence(3, 25), "So it goes. "
    texts = [(i, sentence(200 + i, 6) + shared[i % 9 :] + sentence(300 + i % 4, 12) + again * (i % 30)) for i in range(90)]
    monkeypatch.setattr(repeated_passages, "FREQUENT", 20)
    for fill in (1, 0):
        monkeypatch.setattr(repeated_passages, "MAP_FILL", fill)
        got = repeated_passages.remove_repeats(table(spark, texts)).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == brute_cuts(texts)


def test_empty_table(odd):
    none = odd.limit(0)
    assert near_duplicates.group(none).count() == near_duplicates.keep_one(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == repeated_passages.cut_repeats(none).count() == 0
