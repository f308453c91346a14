"""Credentials in text: fixed patterns, and literals assigned to names that sound secret."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A string may have a prefix, as in b"literal".
STRING = r"""(?: (?: [A-Za-z@$]{1,2} (?=["']) )? (?: "[^"\n]*" | '[^'\n]*' ) )"""
TARGET = r"""
    (?<![\w.\-]) (?P<name>[A-Za-z_][\w.\-]*+) ["']?\]? [ \t]*+
    (?: : [ \t]*+ [A-Za-z_]\w*+ [ \t]*+ (?==[^=]) )?
    (?: => | := | = (?!=) | : (?![:=]) ) [ \t]*+"""
# name = "literal", name: 'literal', "name": literal, name := other + "literal", name: type = "literal"
PAIR = re.compile(rf"""{TARGET}
    (?P<value> (?: {STRING} | [^\s"',;(){{}}\[\]+]++ )
               (?: [ \t]*+ \+ [ \t]*+ (?: {STRING} | [A-Za-z_][\w.]*+ ) )*+ )""", re.VERBOSE)
TERM = re.compile(r""" (?: [A-Za-z@$]{1,2} (?=["']) )? (?: "([^"\n]*)" | '([^'\n]*)' ) | ([^\s"'+]+) """, re.VERBOSE)
# Strings after an open bracket or around a backslash at a line end; they may stand on several lines.
CONTINUED = re.compile(rf"""{TARGET}
    (?: [(\[{{] (?P<inside> (?: (?: \s | \\\r?\n | \+ | [#][^\n]*\n )*+ {STRING} )++ ) (?! \s*: )
      | (?P<after> {STRING}? (?: [ \t]*+ \+? [ \t]*+ \\\r?\n [ \t]*+ \+? [ \t]*+ {STRING} )++ ) )""", re.VERBOSE)
COMMENT = re.compile(r"""(?m)^[ \t]*[#][^\n]*""")
# A YAML block: deeper lines after | or >.
BLOCK = re.compile(rf"""{TARGET}
    [|>][+\-\d]*+ [ \t]*+ (?: [#][^\n]* )? \r?\n
    (?P<block> (?P<indent>[ \t]++) \S[^\n]*+ (?: \n (?P=indent) [^\n]*+ )*+ )""", re.VERBOSE)
OPEN = re.compile(r"[:=>][ \t]*(?:[(\[{]|[|>][+\-\d]*[ \t]*(?:#.*)?\r?$)|\\\r?$")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
PLACEHOLDER = re.compile(r"(?i)^(?:[$<%{].*|(.)\1*|null|none|true|false|example.*|your[_-].*|change[_-]?me)$")

# How strongly a part of a name, or two neighboring parts, speak for a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "api key": 1.0, "private key": 1.0, "access key": 1.0,
    "secret key": 1.0, "signing key": 0.9, "encryption key": 0.9, "auth": 0.7, "bearer": 0.8,
}
THRESHOLD = 0.5
MIN_LENGTH = 6
# Values joined from more parts are kept once and shared by all names that they are carried on to.
SHARED_PARTS = 64
SAMPLE_LENGTH = 32


def name_score(name: str) -> float:
    """The strongest sensitive word in a snake, kebab, dotted or camel case name."""
    parts = [x.lower() for x in NAME_PART.findall(name)]
    pairs = [" ".join(x) for x in zip(parts, parts[1:])]
    return max((SENSITIVE.get(x, 0.0) for x in parts + pairs), default=0.0)


def literal_score(value: str) -> float:
    """How much a value looks like a generated or chosen secret rather than a word or placeholder."""
    if len(value) < MIN_LENGTH or " " in value or PLACEHOLDER.match(value):
        return 0.0
    classes = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit)) + (not value.isalnum())
    variety = min(1.0, len(set(value)) / 6)
    return variety * (1.0 if classes > 1 or value.isdigit() else 0.4)


def sample(value: str) -> str:
    """A short text with the same literal score: the start of a value, and characters of every class in it."""
    if len(value) <= 2 * SAMPLE_LENGTH:
        return value
    distinct = dict.fromkeys(value)
    classes = (next(filter(test, distinct), "") for test in (
        str.islower, str.isupper, str.isdigit, lambda c: not c.isdigit(), lambda c: not c.isalnum()))
    return value[:SAMPLE_LENGTH] + "".join(list(distinct)[:6]) + "".join(classes) + (" " if " " in distinct else "")


def _later_strings(text: str, offset: int, line: str) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Names assigned in a line whose values go on after it or stand in brackets, with their literals."""
    if not OPEN.search(line):
        return []
    found = []
    for name in re.finditer(r"(?<![\w.\-])[A-Za-z_]", line):
        at = offset + name.start()
        if pair := CONTINUED.match(text, at):
            group = "inside" if pair["inside"] else "after"
            comments = [x.span() for x in COMMENT.finditer(text, pair.start(group), pair.end(group))]
            terms = [(term.start(term.lastindex), term.end(term.lastindex)) for term in TERM.finditer(text, *pair.span(group))
                     if term.lastindex in (1, 2)]
            spans = [x for x in terms if not any(a <= x[0] < b for a, b in comments)]
        elif (pair := BLOCK.match(text, at)) and len(pair["indent"]) > len(line) - len(line.lstrip()):
            # Lines such as -----BEGIN PRIVATE KEY----- frame a value.
            spans = [x.span() for x in re.compile(r"(?m)(?<=[ \t])(?![ \t]|-----)[^\s][^\r\n]*(?<!\s)").finditer(text, *pair.span("block"))
                     if not text[text.rfind("\n", 0, x.start()) + 1:x.start()].strip()]
        else:
            continue
        found.append((pair["name"], [(a, b, sample(text[a:b])) for a, b in spans]))
    return found


def assigned_literals(text: str, lines: list[tuple[int, str]]) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names.

    ``lines`` are the lines of ``text`` with an assignment sign, each with its offset. Constants
    propagate in reading order: in ``A = "x1y2z3"`` and then ``password = A``, the literal is
    scored under both names.
    """
    # Start, end and sample of each part of a value; a negative start stands for parts that are shared.
    known: dict[str, list[tuple[int, int, str]]] = {}
    shared: list[list[tuple[int, int, str]]] = []
    reached = set()

    def assign(name: str, pieces: list[tuple[int, int, str]]) -> None:
        pieces = [x for x in dict.fromkeys(pieces) if x[2]]
        if len(pieces) > SHARED_PARTS:
            shared.append(pieces)
            pieces = [(-len(shared), 0, sample("".join(x[2] for x in pieces)))]
        known[name] = pieces
        if name_score(name) * literal_score("".join(x[2] for x in pieces)) >= THRESHOLD:
            reached.update(x[:2] for x in pieces)

    for offset, line in lines:
        for pair in PAIR.finditer(line):
            pieces = []
            for term in TERM.finditer(pair["value"]):
                group = term.lastindex
                if group == 3 and term[3] in known:
                    pieces += known[term[3]]
                elif group:
                    start = offset + pair.start("value") + term.start(group)
                    pieces.append((start, start + len(term[group]), sample(term[group])))
            assign(pair["name"], pieces)
        for name, pieces in _later_strings(text, offset, line):
            assign(name, pieces)
    # A value shares only parts that were there before it.
    for k in range(len(shared), 0, -1):
        if (-k, 0) in reached:
            reached.update(x[:2] for x in shared[k - 1])
    return sorted(x for x in reached if 0 <= x[0] < x[1])


def _assignment_lines(text: str) -> list[tuple[int, str]]:
    lines, at = [], 0
    sign = re.compile("[:=]")
    while found := sign.search(text, at):
        start = text.rfind("\n", at, found.start()) + 1 or at
        stop = text.find("\n", found.start())
        stop = len(text) if stop < 0 else stop
        lines.append((start, text[start:stop]))
        at = stop
    return lines


def find_secrets(text: str | None) -> list[str]:
    """``kind:start:end`` of every secret in a text, by start; offsets are code points, end exclusive.

    ``assign`` is a sensitive word with a value of 6 characters or more, ``access`` an access key
    id of 20 or more, ``hex`` a run of 24 or more lower-case hexadecimal digits. ``literal`` adds
    assigned literals that none of these spans covers. A null or empty text has none.
    """
    if not text:
        return []
    lines = _assignment_lines(text)
    spans = [(offset + m.start(), 0, offset + m.end()) for offset, line in lines
             for m in ASSIGN.finditer(line) if len(m[2]) >= MIN_LENGTH]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = sorted(spans)
    starts, furthest = [x[0] for x in base], [0, *accumulate((x[2] for x in base), max)]
    spans += [(start, 3, end) for start, end in assigned_literals(text, lines) if end > furthest[bisect_right(starts, start)]]
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]


def secrets(text: Column) -> Column:
    """The secrets of a text column as an array of ``kind:start:end``; empty for null texts."""

    @F.arrow_udf("array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(x.as_py()) for x in texts], pa.list_(pa.string()))

    return scan(text)
