"""Plain versions of operators on conversations and words, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict


def trie(conversations):
    """Nodes of the trie of ``{conv_id: [(role, text), ...]}``, as rows of ``prefix_trie`` in order."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((
            len(node), min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


def ordered(rows):
    """Conversations as ``trie`` takes them, from rows of ``conv_id, turn, role, text``; nulls come first."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


def words(texts):
    """Occurrences of every run of letters, A-Z in lower case."""
    ascii_lower = {c: c + 32 for c in range(65, 91)}
    return Counter(w.translate(ascii_lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def spellings(counts, least_length=5, least_count=3, ratio=2):
    """``{word: (form, root, n, n_near, form_n)}`` by comparing words that share a pattern with one gap."""
    known = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    gaps, near = defaultdict(set), defaultdict(set)
    for word in known:
        for i in range(len(word)):
            gaps[word[:i], word[i + 1 :]].add(word)
            shorter = word[:i] + word[i + 1 :]
            if shorter in known:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= ratio * n else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
