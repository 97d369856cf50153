"""Exact and near copies, repeated passages and fingerprints, compared with brute force."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.conftest import ODD_ROWS
from wardflow.llm import exact_copies, fingerprints, groups, jobs, near_copies, repeats


def test_identical_documents(spark, small, texts):
    ids = defaultdict(list)
    for doc_id, text in texts.items():
        ids[text].append(doc_id)
    rows = jobs.identical_documents(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = ids[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()


def test_identical_odd_rows(odd_docs, no_docs):
    rows = exact_copies.group_copies(odd_docs, keep="smallest").collect()
    assert len(rows) == len(ODD_ROWS)
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id == 5} == {(1, 3), (5, 1)}
    assert {r.keep_id for r in rows if r.doc_id in (2, 3)} == {2}
    once = exact_copies.keep_one(odd_docs)
    assert once.columns == odd_docs.columns and once.count() == len({t or "" for _, t in ODD_ROWS})
    assert exact_copies.group_copies(no_docs).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_components(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    where, top = defaultdict(list), {i: i for i in texts}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, own in sets.items():
        common = defaultdict(int)
        for s in own:
            for other in where[s]:
                common[other] += 1
            where[s].append(i)
        for other, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(i), root(other)))
                top[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def check_links(rows, texts):
    want = brute_components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_identical_documents(spark, small, texts):
    check_links(jobs.near_identical_documents(spark, small).collect(), texts)


def edited_family(size, seed):
    """Made-up texts: copies of one, each with some words replaced, and unrelated ones."""
    draw = random.Random(seed)
    base = [f"w{k}" for k in range(120)]
    rows = {}
    for doc_id in range(size):
        own = base.copy() if doc_id % 5 else [f"u{draw.random()}" for _ in range(50)]
        for _ in range(draw.randrange(6)):
            own[draw.randrange(len(own))] = f"x{draw.random()}"
        rows[doc_id] = " ".join(own)
    return rows


def test_one_large_family_is_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 4_000)
    texts = edited_family(300, seed=4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check_links(near_copies.link_copies(docs).collect(), texts)


def test_near_identical_odd_rows(odd_docs, no_docs):
    rows = near_copies.link_copies(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in rows}
    assert {(2, 0, 2), (3, 0, 3), (4, 0, 4), (1, 2, 1), (5, 2, 1), (5, 2, 5)} <= found
    assert near_copies.keep_one(odd_docs).columns == odd_docs.columns
    assert near_copies.link_copies(no_docs).count() == 0


def test_packed_bits_estimate_similarity_without_bias():
    draw = np.random.default_rng(5)
    errors = []
    for share in np.linspace(0.3, 0.95, 60):
        both = draw.integers(0, 1 << 63, 800, np.uint64)
        n = int(800 * share)
        a, b = both[: n + (800 - n) // 2], np.concatenate((both[:n], both[n + (800 - n) // 2 :]))
        signs = [near_copies.packed_bits(near_copies.minima(s)) for s in (a, b)]
        errors.append(near_copies.estimate(signs[0], signs[1][None])[0] - n / 800)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


@pytest.mark.parametrize("seed", range(3))
def test_components_of_random_links(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 360)]
    top = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in top:
        for a, b in links:
            if a != b:
                top[a] = top[b] = min(top[a], top[b])
    rows = groups.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == top and len(rows) == len(top)


def prose(draw, words):
    """Made-up sentences of ten words."""
    each = [f"{draw.choice('bcdfg')}{draw.randrange(100_000)}" for _ in range(words)]
    return " ".join(" ".join(each[k : k + 10]).capitalize() + "." for k in range(0, words, 10))


def test_repeated_passages_go_wherever_they_stand(spark):
    draw = random.Random(1)
    passage, short = prose(draw, 60), prose(draw, 20)
    first, second, third = prose(draw, 100), prose(draw, 100), prose(draw, 100)
    rows = {
        1: f"{first}\n{short}\n{passage}",
        2: f"{second[:-1]} {passage.replace(' ', '  ')} and lower case after it. {short}",
        3: f"{short}\n{passage}\n{third}",
        4: f"{short} {prose(draw, 90)}",
        5: passage,
        6: f"{third[:50]} {prose(draw, 70)}",
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {i for i, r in found.items() if r.removed} == {2, 3, 5}
    assert {i: found[i].text for i in (1, 4, 6)} == {i: rows[i] for i in (1, 4, 6)}
    assert found[5].text == "" and found[5].removed[0].first_id == 1
    (cut,) = found[2].removed
    assert " ".join(rows[2][cut.start : cut.end].lower().split()) == passage.lower()
    assert found[2].text == rows[2][: cut.start] + rows[2][cut.end :]
    assert found[3].text.strip() == third


def test_passages_that_start_and_end_inside_a_sentence_go(spark):
    draw = random.Random(6)
    words = prose(draw, 400).split()
    passage = " ".join(words[5:56])
    rows = {1: " ".join(words[:100]), 2: f"{prose(draw, 50)} so {passage} and {prose(draw, 50)}", 3: " ".join(words[30:69])}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert [rows[2][c.start : c.end] for c in found[2].removed] == [passage] and found[2].removed[0].first_id == 1
    assert not found[1].removed and not found[3].removed


def brute_repeats(texts, size):
    """Numbers of the words of each text that lie in ``size`` words which an earlier text has, or the same further up."""
    seen, out = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\s\x00]+", text.lower())
        own, out[doc_id] = {}, {}
        for k in range(len(words) - size + 1):
            passage = hash(tuple(words[k : k + size]))
            first = seen.get(passage, doc_id if k >= own.setdefault(passage, k) + size else None)
            if first is not None:
                out[doc_id].update((n, min(first, out[doc_id].get(n, first))) for n in range(k, k + size))
        for passage in own:
            seen.setdefault(passage, doc_id)
    return out


def test_repeated_passages_equal_brute_force(spark, small, texts):
    want = brute_repeats(texts, repeats.MIN_WORDS)
    rows = jobs.repeated_passages(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        edges = [0, *(edge for c in r.removed for edge in (c.start, c.end)), None]
        assert (r.text or "") == "".join(texts[r.doc_id][a:b] for a, b in zip(edges[::2], edges[1::2]))
        words = [m.span() for m in re.finditer(r"[^\s\x00]+", texts[r.doc_id])]
        gone = {k: c.first_id for c in r.removed for k, (a, b) in enumerate(words) if c.start <= a and b <= c.end}
        assert gone.keys() == want[r.doc_id].keys()
        for c in r.removed:
            inside = [want[r.doc_id][k] for k, (a, b) in enumerate(words) if c.start <= a and b <= c.end]
            assert c.first_id == min(inside)


def test_repeats_inside_a_text_go_and_one_stays(spark):
    draw = random.Random(2)
    passage, rest = prose(draw, 50), prose(draw, 80)
    docs = spark.createDataFrame([(1, f"{passage}\n{rest}\n{passage}")], "doc_id long, text string")
    (row,) = repeats.remove_repeats(docs).collect()
    assert row.text == f"{passage}\n{rest}\n" and row.removed[0].first_id == 1


def test_repeats_in_odd_rows(odd_docs, no_docs):
    rows = repeats.remove_repeats(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS)
    assert sorted(rows[0].asDict()) == sorted(odd_docs.columns)
    changed = {r.doc_id for r in rows if r.removed}
    assert changed <= {8}
    assert {r.text for r in rows if r.doc_id == 2} == {None}
    assert repeats.remove_repeats(no_docs).count() == 0


def test_edited_fingerprints(spark, small, texts):
    rows = {r.doc_id: r for r in jobs.edited_fingerprints(spark, small).collect()}
    ids = list(texts)
    assert rows.keys() == texts.keys()
    errors = []
    for doc_id, following in zip(ids, [*ids[1:], ids[0]]):
        text, after, r = texts[doc_id], texts[following], rows[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        a, b = shingle_set(text), shingle_set(edited)
        if min(len(a), len(b)) > 200:
            errors.append(r.near_edited - len(a & b) / min(len(a), len(b)))
        assert 0 <= r.near_next <= 1
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.1
    prints = defaultdict(set)
    for doc_id, text in texts.items():
        prints[text].add(rows[doc_id].fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    rows = fingerprints.compare_with_edits(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS)
    assert {r.fingerprint for r in rows if r.doc_id in (2, 3, 4)} == {""}
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def test_fingerprint_of_a_union_is_the_union(spark):
    draw = random.Random(2)
    # Passages of made-up words; joined by what no word can match, they share no shingle across the join.
    passages = [[f"w{draw.randrange(10**6)}" for _ in range(draw.randint(5, 12))] for _ in range(200)]
    whole = [w for p in passages for w in p]
    rows = spark.createDataFrame([(" ".join(p),) for p in [*passages, whole]], "text string")
    *parts, union = [set(r[0]) for r in rows.coalesce(1).select(fingerprints.fingerprint("text")).collect()]
    assert all(p <= union for p in parts) and any(not p for p in parts)


@pytest.mark.parametrize("spread", [1, 7, 2**40 + 1, 2**55 - 5])
def test_next_document_with_any_ids(spark, spread):
    ids = [(i - 60) * spread for i in range(120)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert rows == {i: f"text {j}" for i, j in zip(ids, [*ids[1:], ids[0]])}
