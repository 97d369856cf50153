"""Toxicity by a weighted finite-state grammar over clauses.

Each word belongs to a class: insult, threat, target, negation, reported speech,
clause end, or other.  Three small transducers read the classes of a clause and
mark each insult and threat as negated, reported or aimed at someone; composed,
they are one machine.  What counts is the kind of each match, such as an aimed
insult that is not negated, and how often it occurs.

The grammar comes with a few words of each class.  Training adds words and word
stems that toxic texts use and others do not, and weighs the kinds of match.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wardflow.llm.batches import text_slices
from wardflow.llm.samples import labelled_texts

# English, French, German and Spanish words of each class.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting imbécile idiote crétin dummkopf abschaum imbécil estúpido basura"
THREATS = (
    "kill kills killed killing murder murdered murdering strangle strangled hurt stab stabbed shoot choke smash "
    "tuer tuerai tuera tué égorger étrangler frapper töten töte tötet getötet umbringen ermorden erwürgen verprügeln "
    "matar mataré matará mató degollar asesinar estrangular golpear"
)
TARGETS = "you your he him she her they them tu vous toi il ils elles du dich ihr euch sie tú usted ustedes él ellos"
NEGATIONS = "not no never nobody isn't don't pas jamais aucun nicht kein keine nie nunca jamás"
REPORTS = "said says called wrote quoted dit écrit appelé sagte schrieb nannte dijo escribió llamó"

# Words after a negation or a target that it reaches.
NEGATION_REACH, TARGET_REACH = 3, 5
# Labelled texts that the grammar learns from, in one task.
SAMPLE = 12_000
SHORTEST_STEM = 3
# Evidence for a learned stem, as a log likelihood ratio, and the share of toxic texts among those that have it.
LEAST_EVIDENCE = 16.0
LEAST_SHARE = 0.95

# Labelled texts that are searched together.
TOGETHER = 500
# Words whose class a task remembers before it starts afresh.
REMEMBERED = 1_000_000

INSULT, THREAT, TARGET, NEGATION, REPORT, END, OTHER = b"itynr.o"
_WORDS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;:]")
_KINDS = [f"{word}{marks}" for word in "it" for marks in ("", "a", "n", "na", "r", "ra", "rn", "rna")]

Machine = dict[tuple[int, str], tuple[int, str]]


def _countdown(trigger: str, mark: str, reach: int) -> Machine:
    """Marks each insult and threat within ``reach`` words after the trigger class."""
    steps: Machine = {}
    for left, (symbol, old) in product(range(reach + 1), _readable()):
        marked = symbol + old + (mark if symbol in "it" and left else "")
        steps[left, symbol + old] = (reach if symbol == trigger else max(left - 1, 0), marked)
    return steps


def _from_here(trigger: str, mark: str) -> Machine:
    """Marks each insult and threat after the trigger class until the clause ends."""
    steps: Machine = {}
    for seen, (symbol, old) in product((0, 1), _readable()):
        steps[seen, symbol + old] = (int(seen or symbol == trigger), symbol + old + (mark if symbol in "it" and seen else ""))
    return steps


def _readable() -> list[tuple[str, str]]:
    """Classes with the marks that an earlier machine may have put on them."""
    return [(s, m) for s in "itynro" for m in (("", "r", "n", "rn") if s in "it" else ("",))]


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that does what ``second`` does with the output of ``first``."""
    numbers: dict[tuple[int, int], int] = {(0, 0): 0}
    steps: Machine = {}
    waiting = [(0, 0)]
    while waiting:
        pair = waiting.pop()
        for symbol in "itynro":
            one, middle = first[pair[0], symbol]
            two, out = second[pair[1], middle]
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                waiting.append((one, two))
            steps[numbers[pair], symbol] = (numbers[one, two], out)
    return steps


def _plain(machine: Machine) -> dict[tuple[int, int], tuple[int, int]]:
    """The machine on bytes as input and numbers of match kinds (-1: none) as output."""
    return {
        (state, ord(symbol)): (after, _KINDS.index(out) if out[0] in "it" else -1)
        for (state, symbol), (after, out) in machine.items()
    }


GRAMMAR = _plain(compose(compose(_from_here("r", "r"), _countdown("n", "n", NEGATION_REACH)), _countdown("y", "a", TARGET_REACH)))


class Lexicon(dict):
    """The classes of what stands between two white spaces, one byte a word or clause end.

    Words that start with an insulting stem are insults.
    """

    def __init__(self, stems: list[str]):
        super().__init__()
        self.stems = set(stems)
        self.lengths = sorted({len(s) for s in stems})
        self.base = {}
        for words, kind in ((TARGETS, TARGET), (REPORTS, REPORT), (NEGATIONS, NEGATION), (THREATS, THREAT), (INSULTS, INSULT)):
            self.base |= dict.fromkeys(words.split(), kind)
        # Finds every insult and threat in lower-case text.  It takes accented letters for word ends, so it finds others too.
        whole = "|".join(word.replace("'", "['’]") for word, kind in self.base.items() if kind in (INSULT, THREAT))
        self.pattern = f"(?:^|[^a-z])(?:{''.join(f'{stem}|' for stem in stems)}(?:{whole})(?:[^a-z]|$))"

    def _kind(self, word: str) -> int:
        if not word[0].isalpha():
            return END
        if any(word[:n] in self.stems for n in self.lengths if n <= len(word)):
            return INSULT
        return self.base.get(word.replace("’", "'"), OTHER)

    def __missing__(self, token: str) -> bytes:
        found = self[token] = bytes(map(self._kind, _WORDS.findall(token.lower())))
        return found


def matches(text: str, lexicon: Lexicon) -> np.ndarray:
    """How often each kind of match occurs in the clauses of a text."""
    found = np.zeros(len(_KINDS))
    classes = b"".join(map(lexicon.__getitem__, text.replace("\n", " . ").split()))
    if INSULT not in classes and THREAT not in classes:
        return found
    for clause in classes.split(b"."):
        if INSULT not in clause and THREAT not in clause:
            continue
        state = 0
        for symbol in clause:
            state, kind = GRAMMAR[state, symbol]
            if kind >= 0:
                found[kind] += 1
    return found


def all_matches(texts: Sequence[str], lexicon: Lexicon) -> list[np.ndarray]:
    """:func:`matches` of each text.  One search finds the texts that may have an insult or threat; only they are read word by word."""
    may_match = pc.match_substring_regex(pa.array([t.lower() for t in texts], pa.string()), lexicon.pattern)
    nothing = np.zeros(len(_KINDS))
    return [matches(text, lexicon) if may else nothing for text, may in zip(texts, may_match.to_pylist())]


@dataclass
class Model:
    """Learned stems, and the weights of the match kinds with the bias last."""

    stems: list[str]
    weights: list[float]

    def score(self, found: np.ndarray) -> float:
        total = self.weights[-1] + float(np.log1p(found) @ np.array(self.weights[:-1]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


# An insult or threat weighs most when it is aimed at someone, and little when negated or reported.
PRIOR = Model([], [3.0 * 0.4 ** ("n" in k[1:]) * 0.4 ** ("r" in k[1:]) * 1.3 ** ("a" in k[1:]) for k in _KINDS] + [-3.0])


def insulting_stems(rows: list[tuple[str, int]]) -> list[str]:
    """Word beginnings that toxic texts have and others lack, each as long as its evidence allows.

    Evidence is counted in texts, or in neighbouring words where those are fewer,
    so that copies of one text do not add up.
    """
    toxic = [_WORDS.findall(text.lower()) for text, label in rows if label]
    prior = min(max(len(toxic) / max(len(rows), 1), 1e-3), 0.5)
    least = LEAST_EVIDENCE / -math.log(prior)

    def stems(word: str) -> list[str]:
        return [word[:n] for n in range(SHORTEST_STEM, len(word) + 1)]

    have = Counter()
    for words in toxic:
        have.update({s for w in set(words) for s in stems(w)})
    have = {s: n for s, n in have.items() if n >= least}
    clean = Counter()
    for some in batched((text for text, label in rows if not label), TOGETHER):
        starts = {s[:SHORTEST_STEM] for s in have}
        for text in some:
            words = set(_WORDS.findall(text.lower()))
            clean.update({s for w in words if w[:SHORTEST_STEM] in starts for s in stems(w) if s in have})
        # Most stems soon turn up in too many clean texts, and are not looked for in the rest.
        have = {s: n for s, n in have.items() if n / (n + clean[s]) >= LEAST_SHARE}
    starts = {s[:SHORTEST_STEM] for s in have}
    around: dict[str, set] = {s: set() for s in have}
    for words in toxic:
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word[:SHORTEST_STEM] in starts:
                for stem in stems(word):
                    if stem in around:
                        around[stem].add((before, after))
    sure = {}
    for stem, contexts in around.items():
        yes, no = min(have[stem], len(contexts)), clean[stem]
        share = yes / (yes + no)
        evidence = yes * math.log(share / prior) + (no * math.log((1 - share) / (1 - prior)) if no else 0)
        if evidence >= LEAST_EVIDENCE:
            sure[stem] = have[stem]
    # A stem gives way to a longer one that nearly all its texts have.
    longer = {s[:-1] for s, n in sure.items() if n >= 0.95 * sure.get(s[:-1], math.inf)}
    kept = sure.keys() - longer
    return sorted(s for s in kept if not any(s[:n] in kept for n in range(SHORTEST_STEM, len(s))))


def learn(rows: list[tuple[str, int]]) -> Model:
    """Stems and weights from texts and their labels, 0 or 1; the weights stay near ``PRIOR`` where there is no evidence."""
    stems = insulting_stems(rows)
    lexicon = Lexicon(stems)
    found = [counts for some in batched(rows, TOGETHER) for counts in all_matches([text for text, _ in some], lexicon)]
    x = np.array([np.append(np.log1p(counts), 1.0) for counts in found])
    y = np.array([label for _, label in rows])
    prior = np.array(PRIOR.weights)
    weights = prior.copy()
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + (weights - prior)
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + np.eye(len(prior)), slope)
    return Model(stems, weights.tolist())


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, label: str = "toxic", sample: int = SAMPLE) -> Model:
    """A model learned from about ``sample`` rows of ``labels`` for which ``learn_from`` holds; ``PRIOR`` if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        if rows:
            yield pa.RecordBatch.from_pydict({"model": pa.array([json.dumps(vars(learn(rows)))])})

    found = labelled_texts(docs, labels, label, learn_from, sample).mapInArrow(run, "model string").collect()
    return Model(**json.loads(found[0].model)) if found else PRIOR


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that each whole text is toxic: ``doc_id`` and ``score``, one row per input row.

    Null and empty texts match nothing and get the score that the bias alone
    gives.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value.stems)
        for batch, texts in text_slices(batches):
            if len(lexicon) > REMEMBERED:
                lexicon.clear()
            scores = [shared.value.score(counts) for counts in all_matches(texts, lexicon)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
