"""Credentials in text: known patterns, and formats learned from what they match.

Values that the patterns find are labelled examples, and so are random keys in
formats that services have published.  A prefix tree of their character classes
is folded into a probabilistic automaton by merging states whose continuations
do not differ significantly (ALERGIA).  A second automaton is learned from
ordinary strings of the same length: words, numbers, and both joined by signs.
Any other long string that the first finds clearly more likely is reported as
well, also where it is joined to what a pattern matches.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.samples import sample_per_group

KINDS = ("assign", "access", "hex", "format")
# A name, a sign and a value of six characters or more; letters in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SIGNS = "+/_=-"  # may join a credential to its neighbour
MIXED = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]")  # a digit beside a letter

# Key formats as their services describe them: what a key starts with, the characters that follow, and how many.
LETTERS_AND_DIGITS = string.ascii_letters + string.digits
PUBLISHED_FORMATS = {
    "GitHub access token": ("ghp_", LETTERS_AND_DIGITS, 36),
    "GitLab access token": ("glpat-", LETTERS_AND_DIGITS + "_-", 20),
    "npm access token": ("npm_", LETTERS_AND_DIGITS, 36),
    "Stripe secret key": ("sk_live_", LETTERS_AND_DIGITS, 24),
    "Google API key": ("AIza", LETTERS_AND_DIGITS + "_-", 35),
    "AWS secret access key": ("", LETTERS_AND_DIGITS + "+/", 40),
    "DigitalOcean access token": ("dop_v1_", "0123456789abcdef", 64),
    "Mailchimp API key": ("", "0123456789abcdef", 32),
    "SHA-1 based key in capitals": ("", "0123456789ABCDEF", 40),
}

# Character classes of formats and how many characters each has.
CLASSES = {"0123456789": "9", "abcdef": "a", "ghijklmnopqrstuvwxyz": "z", "ABCDEF": "A", "GHIJKLMNOPQRSTUVWXYZ": "Z", "+/_.=-": "-"}
CLASS_OF = str.maketrans({c: name for chars, name in CLASSES.items() for c in chars})
CLASS_SIZE = {name: len(chars) for chars, name in CLASSES.items()}
END = ""

# Strings without letters that are no keys, described in the same way.
ORDINARY_FORMATS = {
    "card or account number": ("", string.digits, 16),
    "date and time": ("20", string.digits + "-_", 17),
    "ruled line": ("", "-=_", 24),
}


@dataclass
class FormatAutomaton:
    """Counts of each state's arcs, by character class; ``END`` counts strings that stop there."""

    arcs: list[dict[str, int]] = field(default_factory=lambda: [{}])
    counts: list[Counter] = field(default_factory=lambda: [Counter()])

    def add(self, string: str) -> None:
        state = 0
        for symbol in string:
            self.counts[state][symbol] += 1
            if symbol not in self.arcs[state]:
                self.arcs[state][symbol] = len(self.arcs)
                self.arcs.append({})
                self.counts.append(Counter())
            state = self.arcs[state][symbol]
        self.counts[state][END] += 1

    def alike(self, a: int, b: int, significance: float) -> bool:
        """No continuation of two states differs by more than Hoeffding's bound allows."""
        width = math.sqrt(0.5 * math.log(2 / significance))
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            bound = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / n - self.counts[b][symbol] / m) > bound:
                    return False
            waiting += [(self.arcs[a][s], self.arcs[b][s]) for s in self.arcs[a].keys() & self.arcs[b].keys()]
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to ``into``."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.counts[into] += self.counts[state]
            for symbol, target in self.arcs[state].items():
                if symbol in self.arcs[into]:
                    waiting.append((self.arcs[into][symbol], target))
                else:
                    self.arcs[into][symbol] = target

    def merge_states(self, significance: float) -> None:
        """Settle states from the root on; the most travelled open state is merged with a settled one or settled."""
        settled = [0]
        while True:
            known = set(settled)
            open_arcs = [(s, c, t) for s in settled for c, t in self.arcs[s].items() if t not in known]
            if not open_arcs:
                return
            source, symbol, target = max(open_arcs, key=lambda x: (self.counts[x[0]][x[1]], -x[2]))
            match = next((s for s in settled if self.alike(s, target, significance)), None)
            if match is None:
                settled.append(target)
            else:
                self.arcs[source][symbol] = match
                self.fold(match, target)

    def likelihood(self, string: str) -> float:
        """Mean log-probability of a character of ``string``; rare arcs are smoothed."""
        state, total = 0, 0.0
        for symbol in string.translate(CLASS_OF):
            counts = self.counts[state]
            total += math.log((counts[symbol] + 0.1) / (counts.total() + 0.1 * (len(CLASS_SIZE) + 1)) / CLASS_SIZE[symbol])
            state = self.arcs[state].get(symbol, 0)
        return total / max(len(string), 1)


def learn_format(strings: list[str], significance: float = 0.01) -> FormatAutomaton:
    automaton = FormatAutomaton()
    for s in strings:
        automaton.add(s.translate(CLASS_OF))
    automaton.merge_states(significance)
    return automaton


def made_up_strings(formats: dict[str, tuple[str, str, int]], count: int) -> list[str]:
    """``count`` random strings of each format; no credential of anything."""
    pick = random.Random(0)
    return [start + "".join(pick.choices(chars, k=length)) for start, chars, length in formats.values() for _ in range(count)]


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of what the patterns match, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return found


def other_strings(text: str, found: list[tuple]) -> list[tuple[int, int, str]]:
    """Long strings of credential characters that no pattern touches."""
    touched = sorted((start, end) for start, end, *_ in found)
    others, passed, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while passed < len(touched) and touched[passed][0] < m.end():
            reach = max(reach, touched[passed][1])
            passed += 1
        if reach <= m.start():
            others.append((*m.span(), m[0]))
    return others


def unmatched_strings(text: str, found: list[tuple]) -> list[tuple[int, int, str]]:
    """Long strings of credential characters between the matches, without a sign that joins them to one."""
    strings, done = [], 0
    for start, end in [*sorted((start, end) for start, end, *_ in found), (len(text) + 1, len(text) + 1)]:
        if start > done:
            first = done + (0 < done < len(text) and text[done] in SIGNS)
            last = start - (start <= len(text) and text[start - 1] in SIGNS)
            strings += [(*m.span(), m[0]) for m in CANDIDATE.finditer(text, first, last)]
        done = max(done, end)
    return strings


@dataclass
class CredentialModel:
    credential: FormatAutomaton
    ordinary: FormatAutomaton
    margin: float
    least: float  # likelihood that nearly all known credentials reach

    def looks_secret(self, string: str) -> bool:
        likelihood = self.credential.likelihood(string)
        return likelihood >= self.least and likelihood - self.ordinary.likelihood(string) > self.margin

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end), by start and then in the order of ``KINDS``."""
        if not text:
            return []
        found = pattern_spans(text)
        spans = [(start, KINDS.index(kind), end) for start, end, kind, _ in found]
        for start, end, string in unmatched_strings(text, found):
            if self.looks_secret(string):
                spans.append((start, KINDS.index("format"), end))
        return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def fit_credential_model(
    docs: DataFrame,
    *,
    examples: int = 1000,
    margin: float = 0.5,
    formats: dict[str, tuple[str, str, int]] = PUBLISHED_FORMATS,
    keys_per_format: int = 100,
) -> CredentialModel:
    """Learn formats from at most ``examples`` credentials in the texts and as many ordinary strings.

    All texts are searched; distinct values with the smallest hashes are kept.
    Long strings in which no digit stands beside a letter count as ordinary.
    ``keys_per_format`` random keys of each of ``formats`` join the credentials.
    ``margin`` is how much likelier a character must be as part of a
    credential.  Without examples of both, only the patterns report anything.
    """

    def examples_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values: set[tuple[str, bool]] = set()
            for text in batch.column(0):
                if text := text.as_py():
                    found = pattern_spans(text)
                    values.update((value, True) for *_, value in found)
                    values.update((s, False) for *_, s in other_strings(text, found) if not MIXED.search(s))
            ordered = sorted(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in ordered], pa.string()), pa.array([s for _, s in ordered], pa.bool_())],
                names=["value", "secret"],
            )

    values = docs.select("text").mapInArrow(examples_in, "value string, secret boolean").distinct()
    rows = sample_per_group(values, "secret", "value", examples).collect()
    known = {flag: sorted(r["value"] for r in rows if r["secret"] == flag) for flag in (True, False)}
    if known[False]:
        known[False] += made_up_strings(ORDINARY_FORMATS, 1 + len(known[False]) // 10)  # words stay the most
    known[True] += made_up_strings(formats, keys_per_format)
    credential, ordinary = learn_format(known[True]), learn_format(known[False])
    if not (known[True] and known[False]):
        return CredentialModel(credential, ordinary, math.inf, math.inf)
    likelihoods = sorted(credential.likelihood(value) for value in known[True])
    return CredentialModel(credential, ordinary, margin, likelihoods[len(likelihoods) // 100])


def credential_spans(model: CredentialModel) -> Column:
    """Array of (kind, start, end) for column text; empty for null and empty texts."""
    names = ("kind", "start", "end")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def spans(text: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, s)) for s in model.spans(t.as_py())] for t in text], kind)

    return spans.asNondeterministic()("text")


def redacted_text(model: CredentialModel, mark: str = "[REDACTED]") -> Column:
    """Column text with ``mark`` in place of each credential; overlapping ones share a mark."""

    def redact(text: str | None) -> str | None:
        spans = model.spans(text)
        if not spans:
            return text
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    @F.arrow_udf("string")
    def redacted(text: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in text], pa.string())

    return redacted("text")
