"""Text that a regular expression can't match without, to tell quickly which rules may match a sentence.

With hundreds of rules, trying each on every sentence is what costs. Most rules name a term, so a
sentence without any spelling of it can't match. All these spellings become one expression shaped like
a tree of letters, which takes about the same time however many there are.
"""

from __future__ import annotations

import re
import warnings
from re import _constants as ops
from re import _parser

#: Spellings of fewer characters occur in too many sentences to tell them apart.
SHORTEST = 3
#: A rule with more alternatives than this is tried on every sentence.
MOST = 200

REPEATS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)


def _parsed(pattern: str):
    """The parts of a Java pattern; None if Python reads it in another way than Java, or not at all."""
    if re.search(r"\(\?[a-zA-Z]*[uUx]|\(\?<?[A-Za-z-]*-|\\[QEGZzXRhHvVN]|\\b\{|&&", pattern):
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error")  # such as for a set within a set
            return _parser.parse(pattern)
    except (re.error, Warning, OverflowError, RecursionError):
        return None


def required_words(pattern: str) -> set[str] | None:
    """Lower-case ASCII spellings of which every match of a Java pattern holds at least one; None if there are none.

    Patterns that Python reads in another way than Java, or not at all, give None.
    """
    parts = _parsed(pattern)
    return None if parts is None else _best(parts)


def may_match_empty(pattern: str) -> bool:
    """False only if every match of a Java pattern has at least one character."""
    parts = _parsed(pattern)
    return parts is None or re.search(r"\\[1-9]", pattern) is not None or parts.getwidth()[0] == 0


def _best(items) -> set[str] | None:
    """The most telling requirement among the parts of a sequence."""
    found, run = [], ""
    for op, value in [*items, (None, None)]:
        if op is ops.LITERAL and value < 128:
            run += chr(value).lower()
            continue
        found.append({run})
        run = ""
        if op is ops.SUBPATTERN:
            found.append(_best(value[3]))
        elif op is ops.ATOMIC_GROUP:
            found.append(_best(value))
        elif op in REPEATS and value[0] > 0:
            found.append(_best(value[2]))
        elif op is ops.BRANCH:
            branches = [_best(x) for x in value[1]]
            found.append(None if None in branches else set().union(*branches))
    usable = [x for x in found if x and len(x) <= MOST and min(map(len, x)) >= SHORTEST]
    return max(usable, key=lambda x: (min(map(len, x)), -len(x)), default=None)


def letter_tree(words: set[str]) -> str:
    """A Java pattern for the longest of ``words`` at a place; words that share a beginning share it there."""
    following: dict[str, set[str]] = {}
    for word in words - {""}:
        following.setdefault(word[0], set()).add(word[1:])
    branches = [re.escape(letter) + letter_tree(rest) for letter, rest in sorted(following.items())]
    if not branches:
        return ""
    joined = branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
    return f"(?:{joined})?" if "" in words else joined


def any_word(words: set[str], before: str = "") -> str:
    """A Java pattern for the longest of ``words`` at a place where ``before``, a condition of no length, holds.

    Most places are ruled out by their first characters, which takes less time than the condition and the tree.
    """
    if not words - {""}:
        return "(?!)"
    shortest = min(map(len, words))
    firsts = "".join(f"[{''.join(re.escape(x) for x in sorted({w[at] for w in words}))}]" for at in range(min(SHORTEST, shortest)))
    return f"(?={firsts}){before}(?:{letter_tree(words)})"


def rules_by_word(required: dict[int, set[str]]) -> dict[str, list[int]]:
    """For each word the rules that it, or a word it begins with, makes possible."""
    words = set().union(*required.values())
    return {word: sorted(rule for rule, own in required.items() if any(word.startswith(x) for x in own)) for word in sorted(words)}
