"""Plain-Python statements of the sentence rules, used as brute-force checks in tests."""

import re

WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
BLOCKS = ("\r\n \r\n", "\r\n\r\n\r\n", "\r\n\r\n", "\n\n\n", "\n\n")
ABBREV = ("dr.", "mr.", "mrs.", "ms.", "e.g.", "i.e.")


def _is_ws(ch):
    return re.fullmatch(WS, ch) is not None


def _breaks(text):
    """Character ranges [a, b) of whitespace runs that end a sentence."""
    out = []
    i, n = 0, len(text)
    while i < n:
        if not _is_ws(text[i]):
            i += 1
            continue
        j = i
        while j < n and _is_ws(text[j]):
            j += 1
        run = text[i:j]
        brk = any(b in run for b in BLOCKS)
        if not brk and i > 0 and text[i - 1] in ".!?":
            brk = True
            if text[i - 1] == ".":
                head = text[:i].lower()
                for a in ABBREV:
                    if head.endswith(a):
                        k = len(head) - len(a)
                        prev = head[k - 1] if k > 0 else ""
                        if not (prev.isalnum() or prev == "_"):
                            brk = False
        if brk:
            out.append((i, j))
        i = j
    return out


def split_sentences(text, max_len=200, cut_after_limit=False):
    """List of (start, end_inclusive, sentence)."""
    pieces, pos = [], 0
    for a, b in _breaks(text) + [(len(text), len(text))]:
        pieces.append((pos, a))
        pos = b
    out = []
    for a, b in pieces:
        while a < b and _is_ws(text[a]):
            a += 1
        while b > a and _is_ws(text[b - 1]):
            b -= 1
        while b - a > max_len:
            cut = None
            first = a + max_len if cut_after_limit else a + max_len - 1
            for k in range(first, a, -1):
                if _is_ws(text[k]):
                    cut = k
                    break
            if cut is None:
                e, nxt = a + max_len, a + max_len
            else:
                e, nxt = cut, cut
            while e > a and _is_ws(text[e - 1]):
                e -= 1
            out.append((a, e - 1, text[a:e]))
            a = nxt
            while a < b and _is_ws(text[a]):
                a += 1
        if b > a:
            out.append((a, b - 1, text[a:b]))
    return out
