"""Find personal data in texts: patterns, and a semi-Markov conditional random field for what they miss.

Four patterns find email addresses, IP addresses, card and phone numbers in their
usual form.  People also write "jane at example dot org", leave out the plus of a
phone number or put dots into a card number.  For these, the field scores whole
spans of up to ``LONGEST`` tokens: their digit groups, check digits, separators
and the words around them.  Dynamic programming picks the best set of spans of
one stretch of text at once, so boundaries and kinds are decided together.

The field is fitted on ``EXAMPLES``, sentences with marked spans and with numbers
that are none, such as dates, order numbers and card numbers with a wrong check
digit.  It depends on no table.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.llm.batches import with_text_results

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16  # tokens of a span
MOST_GROUPS = 6  # of digits in a number
NEARBY = 40  # characters around a digit, at sign or "dot" that the field looks at
FILLS, PASSES, RATE, DECAY = 12, 12, 0.3, 1e-3

# Digits never precede a match, and what a part can take it takes whole, so long runs are read once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
HINT = re.compile(r"[0-9]+|@|[\[(]at[\])]")
AT = re.compile(r"@|[\[({ ]at[\])} ]", re.I)
DOT = re.compile(r"\.(?=\w)|[\[({ ]dot[\])} ]", re.I)

# Made-up sentences.  A span is {kind:form}; in forms and {form}, 0 stands for any
# digit, 1-9 for themselves, ~ for a digit up to 2, and ! ends a number with a right
# check digit and ? with a wrong one.
EXAMPLES = """
call {phone:(500) 000-0000} today
phone {phone:000-000-0000} or come by
Tel. {phone:000 000 0000}, ask for Ann
my number is {phone:000.000.0000}.
reach me at {phone:(200) 000 0000} after six
Telefon: {phone:0049 30 0000000}
fax {phone:030/0000000} and mail
{phone:+1 (000) 000-0000} {000000} were his last words
{phone:+44 00 0000 0000} {10.20.30} on the card
mobile {phone:0000 000000}
Tel {phone:01 00 00 00 00} le matin
the office ({phone:000-000-0000}) is open
write to {email:jane at example dot org} soon
mail {email:j.roe [at] mail [dot] example [dot] com} please
contact: {email:info(at)example.org}
{email:eva.moss at post dot example dot org}, or come by
send it to {email:bob00 (at) example (dot) net} now
{email:ann_lee(at)example.com} has the keys
have a look at example.com for more
they met at example.org in 2000000
card {card:0000.0000.0000.000!} expires soon
paid with {card:0000/0000/0000/000!} yesterday
Visa {card:0000_0000_0000_000!}
from {ip:~0[.]~0[.]~0[.]~0} came many requests
blocked {ip:~00[.]~0[.]0[.]~} again
ping {ip:10[.]0[.]0[.]0} please
server {ip:~00 . ~00 . 0 . ~0} is down
order {000000000000000?} was sent
the {000000000000000?} of that
reference {0000 0000 0000 000?} is closed
parcel {0000000000000000000000} arrived
invoice {0000000000} of {2000-10-00}
on {2010-10-20} at {10:30:00} we met
born {20.10.1900} in Rome
from {1900} to {2000}, about {00 000} people
between {1000-2000} and {2000-3000} tons
version {1.2.30.4.5} of the tool
ISBN {978-3-00-000000-0} is out of print
it cost {1,000,000.00} or {000.000,00} in all
pi is {3.1415926535}
at {1700000000} seconds the clock stopped
key = "{00}ab{000}c{0000000}de{000000000000}"
id {000000}-{0000}-{0000}-{0000}-{00000000}
see {0000000} and {00000000} for more
scores {10 20 30 40 50 60 70}
table {1} {22} {333} {4444} {55555}
we meet at noon and the dot is red
look at this dot on the map
{000000000000000?}!! and so on
rows {0000000000} {0000000000} {0000000000}
position {00.000000}, {10.000000}
"""


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all spans in their usual form, leftmost first and without overlap within a kind."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            free = domain.end()
            spans.append(("email", start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        if len(found[0]) >= 14 and 14 <= len(digits := only_digits(found[0])) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(only_digits(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _features(text: str, start: int, end: int, before: str) -> list[str]:
    """What the field knows of a span: its form as a whole and its surroundings."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    found = ["any", f"digits {len(digits)}", f"before {before.lower()}", f"starts {'0' if span[0].isdigit() else 'a' if span[0].isalpha() else span[0]}"]
    found.append("groups " + "-".join(str(len(group)) for group in groups))
    found.append("between " + "".join(sorted(set(re.sub(r"\w", "", re.sub(r"\s", " ", span))))))
    if len(digits) >= 14:
        found.append("checked" if luhn(digits) else "unchecked")
    if len(groups) == 4 and all(len(group) <= 3 and int(group) <= 255 for group in groups):
        found.append("bytes")
    if at := AT.search(span):
        dots = len(DOT.findall(span, at.end()))
        found.append(f"address {min(dots, 3)} {span[-1].isalpha()} {' ' in span[: at.start()]}")
        found.append("marked" if re.search(r"[@\[({]", span) or re.search(r"\bdot\b", span) else "unmarked")
    elif any(map(str.isalpha, span)):
        found.append("letters")
    for name, near in (("left", text[start - 1 : start]), ("right", text[end : end + 1])):
        found.append(f"{name} {'a' if near.isalnum() else near if near in '-./\"_' else ''}")
    return found


def _candidates(text: str, tokens: list[re.Match]) -> list[tuple[int, int, list[str]]]:
    """First token, token after the last, and features of every span that may be personal data."""
    digits = np.cumsum([0, *(len(t[0]) if t[0][0] in "0123456789" else 0 for t in tokens)]).tolist()
    groups = np.cumsum([0, *(t[0][0] in "0123456789" for t in tokens)]).tolist()
    letters = np.cumsum([0, *(t[0][0].isalpha() for t in tokens)]).tolist()
    found = []
    for i, first in enumerate(tokens):
        if not (first[0][0].isalnum() or first[0] in "(+"):
            continue
        for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
            start, end = first.start(), tokens[j - 1].end()
            if j - i > 1 and tokens[j - 1].start() - tokens[j - 2].end() > 1:
                break
            if not tokens[j - 1][0][0].isalnum():
                continue
            if letters[i] == letters[j]:
                if digits[j] - digits[i] > 19 or groups[j] - groups[i] > MOST_GROUPS:
                    break
                possible = digits[j] - digits[i] >= 7 or text.find("[.]", start, end) > 0
            else:
                at = AT.search(text, start, end)
                possible = at and DOT.search(text, at.end(), end)
            if possible:
                found.append((i, j, _features(text, start, end, tokens[i - 1][0] if i else "")))
    return found


def _scores(weights: dict[str, np.ndarray], candidates: list) -> np.ndarray:
    return np.array([sum(weights[name] for name in features if name in weights) + np.zeros(len(KINDS)) for *_, features in candidates])


def _marked(example: str, pick: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """An example with its forms filled in, and its spans."""
    text, spans = "", []
    for part in re.split(r"(\{[^}]*\})", example):
        kind, _, form = part[1:-1].rpartition(":") if part[:1] == "{" else ("", "", "")
        if part[:1] == "{" and kind not in KINDS:
            kind, form = "", part[1:-1]
        filled = re.sub("[0~]", lambda m: str(pick.randint(0, 9 if m[0] == "0" else 2)), form) if part[:1] == "{" else part
        if filled[-1:] in ("!", "?") and form:
            right = next(d for d in "0123456789" if luhn(only_digits(filled) + d))
            filled = filled[:-1] + (right if form[-1] == "!" else str((int(right) + pick.randint(1, 9)) % 10))
        if kind:
            spans.append((kind, len(text), len(text) + len(filled)))
        text += filled
    return text, spans


@lru_cache(maxsize=1)
def fit() -> dict[str, np.ndarray]:
    """Weight of every feature for each kind, by gradient steps on the likelihood of the examples' spans."""
    pick, cases = random.Random(5), []
    for example in EXAMPLES.strip().splitlines() * FILLS:
        text, spans = _marked(example, pick)
        tokens = list(TOKEN.finditer(text))
        candidates = _candidates(text, tokens)
        if candidates:
            places = {(tokens[i].start(), tokens[j - 1].end()): at for at, (i, j, _) in enumerate(candidates)}
            true = np.zeros((len(candidates), len(KINDS)))
            for kind, start, end in spans:
                true[places[start, end], KINDS.index(kind)] = 1
            if pick.random() < 0.5:  # also learn to do without the word before
                candidates = [(i, j, [name for name in features if not name.startswith("before ")]) for i, j, features in candidates]
            cases.append((len(tokens), candidates, true))
    weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS)))
    squares: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(KINDS), 1e-6))
    for _ in range(PASSES):
        pick.shuffle(cases)
        for length, candidates, true in cases:
            scores = _scores(weights, candidates)
            # Sums over all ways to cut the tokens before and after each place; a token outside spans scores 0.
            whole = np.logaddexp.reduce(scores, axis=1)
            before, after = np.full(length + 1, -np.inf), np.full(length + 1, -np.inf)
            before[0] = after[length] = 0
            order = sorted(range(len(candidates)), key=lambda at: candidates[at][1])
            for place in range(1, length + 1):
                before[place] = before[place - 1]
                while order and candidates[order[0]][1] == place:
                    at = order.pop(0)
                    before[place] = np.logaddexp(before[place], before[candidates[at][0]] + whole[at])
            order = sorted(range(len(candidates)), key=lambda at: -candidates[at][0])
            for place in range(length - 1, -1, -1):
                after[place] = after[place + 1]
                while order and candidates[order[0]][0] == place:
                    at = order.pop(0)
                    after[place] = np.logaddexp(after[place], after[candidates[at][1]] + whole[at])
            around = np.array([before[i] + after[j] for i, j, _ in candidates]) - before[length]
            slopes = true - np.exp(scores + around[:, None])
            for (*_, features), slope in zip(candidates, slopes):
                for name in features:
                    step = slope - DECAY * weights[name]
                    squares[name] += step**2
                    weights[name] += RATE * step / np.sqrt(squares[name])
    return dict(weights)


def _stretches(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Parts of lines near digits, at signs and dots that no pattern has taken."""
    hints = [m.span() for m in HINT.finditer(text)]
    dot = text.find(" dot ")
    while dot >= 0:
        hints.append((dot, dot + 5))
        dot = text.find(" dot ", dot + 5)
    taken = sorted((start, end) for _, start, end in taken)
    found: list[list[int]] = []
    at = 0
    for start, end in sorted(hints):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] <= start:
            continue
        if found and start - NEARBY <= found[-1][1]:
            found[-1][1] = end + NEARBY
            found[-1][2] += end - start
        else:
            found.append([start - NEARBY, end + NEARBY, end - start])
    return [(max(0, start), end) for start, end, size in found if size >= 7 or any(c in text[max(0, start) : end] for c in ("@", " dot ", "(at)", "[at]", "[.]"))]


def field_spans(text: str, weights: dict[str, np.ndarray], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The most likely set of further spans, none of which touches one already ``taken``."""
    spans = []
    for start, end in _stretches(text, taken):
        tokens = list(TOKEN.finditer(text, start, end))
        candidates = [
            c for c in _candidates(text, tokens) if not any(a < tokens[c[1] - 1].end() and b > tokens[c[0]].start() for _, a, b in taken)
        ]
        if not candidates:
            continue
        scores = _scores(weights, candidates)
        ending = defaultdict(list)
        for (i, j, _), score in zip(candidates, scores):
            ending[j].append((i, int(score.argmax()), float(score.max())))
        best, choice = [0.0], [None]
        for place in range(1, len(tokens) + 1):
            options = [(best[place - 1], None), *((best[i] + score, (i, kind)) for i, kind, score in ending[place])]
            value, how = max(options, key=lambda option: option[0])
            best.append(value)
            choice.append(how)
        place = len(tokens)
        while place:
            if choice[place]:
                i, kind = choice[place]
                spans.append((KINDS[kind], tokens[i].start(), tokens[place - 1].end()))
                place = i
            else:
                place -= 1
    return spans


def find(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``pattern_spans`` and all ``spans`` of each text: kind, start and end (exclusive) in code points.

    Spans are ordered by start, then kind.  One row per input row; null and empty
    texts have no spans.  Other columns are ignored, whatever their names.
    """
    weights = fit()

    def both(text: str | None) -> tuple[list, list]:
        usual = pattern_spans(text) if text else []
        further = field_spans(text, weights, usual) if text else []
        return tuple([dict(zip(("kind", "start", "end"), span)) for span in in_order(spans)] for spans in (usual, usual + further))

    span = "array<struct<kind:string,start:long,end:long>>"
    return with_text_results(docs, text, f"pattern_spans {span}, spans {span}", lambda: lambda texts: list(zip(*map(both, texts))), [id_column])
