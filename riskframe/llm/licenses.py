"""License scans: notice phrases, identifier tags and license expressions in text.

One Aho-Corasick automaton finds all phrases in one pass over a text's words.
Where it finds an identifier tag, the expression behind the tag is parsed with
a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.words import ALNUM_BYTES, read_table

#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices that name a license in other words.
NOTICES = {
    "bsd license": "bsd", "mozilla public license": "mpl", "eclipse public license": "epl",
    "isc license": "isc", "creative commons": "cc", "cc by": "cc", "cc0": "cc",
    "permission is hereby granted free of charge": "mit", "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd", "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
#: Label of a license identifier by its first part, and whether it is permissive. Of others that is unknown.
FAMILIES = {
    "0bsd": True, "mit": True, "apache": True, "bsd": True, "isc": True, "cc0": True, "unlicense": True, "zlib": True,
    "gpl": False, "lgpl": False, "agpl": False, "mpl": False, "epl": False, "cc": False,
}
LABELS = {"cc0": "cc", "0bsd": "bsd"}
BINDS = {"or": 1, "and": 2, "with": 3}
SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, permissive boolean")


def to_postfix(expression: str) -> list[str]:
    """Order a license expression's identifiers and operators for evaluation.

    Reading stops at the first token that can't continue the expression, so
    trailing prose or comment marks are ignored. Unclosed brackets close at the end.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|\S", expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif word in BINDS or not re.match(r"[a-z0-9]", word):
                break
            else:
                out.append(word)
                operand_next = False
        elif token == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next and waiting and waiting[-1] in BINDS:
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], bool | None]:
    """Labels that an expression names, and whether permissive terms can be chosen.

    ``or`` leaves the choice to the reader, ``and`` asks for both sides, and
    ``with`` adds an exception to the license before it. None: no license named,
    or the answer hangs on one that is not known.
    """
    stack: list[tuple[set[str], bool | None]] = []
    for token in to_postfix(expression):
        if token in BINDS:
            if len(stack) < 2:
                break
            (right, free_right), (left, free_left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, free_left))
            else:
                sides, decides = {free_left, free_right}, token == "or"
                free = decides if decides in sides else None if None in sides else not decides
                stack.append((left | right, free))
        else:
            family = re.match(r"cc0|0bsd|[^-.+0-9]*", token)[0] or token
            stack.append(({LABELS.get(family, family)}, FAMILIES.get(family)))
    return stack[0] if stack else (set(), None)


def build_automaton():
    """The automaton over all phrases, each with a blank on either side."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **PHRASES, TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes | None, automaton) -> tuple:
    """The columns of ``SCHEMA`` for one UTF-8 text."""
    words = (text or b"").translate(ALNUM_BYTES).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    found, labels, places, tagged = set(), set(), [], False
    at = seen = strength = 0
    for start, phrase, label in sorted((end + 1 - len(p) - 2, p, x) for end, (p, x) in automaton.iter(joined)):
        seen += joined.count(" ", at, start)
        at = start
        strength += 1
        if phrase in PHRASES:
            places.append(seen)
            found.add(label)
        tagged |= phrase == TAG
        if label:
            labels.add(label)
    permissive = None
    if tagged:
        for tail in EXPRESSION.findall(text.decode("utf-8", "replace")):
            named, free = evaluate(tail)
            labels |= named
            if free is not None:
                permissive = free if permissive is None else permissive and free
                strength += 2
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted(found)), ",".join(sorted(labels)), 1 - 0.5 ** strength, permissive)


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """License findings of every document, one row for each input row.

    Null and empty texts have no words and no labels. ``score`` grows from 0
    towards 1 with the number of notices; ``permissive`` is null without a
    readable license expression.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            rows = [scan_text(t, automaton) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = [list(c) for c in zip(*rows)] or [[]] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                [key, *(x.split()[0] for x in SCHEMA.split(", "))])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, {SCHEMA}")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document, for deciding what may be trained on."""
    return scan_licenses(read_table(spark, root, "documents"))
