"""Plain-Python statement of the lexicon rules, used to check the Spark scorer."""

import math
import re
import string

WS = re.compile(r"[\s\x0b   -     　\x1c-\x1f\x85]+")


def _half_even(x, places):
    # Python's round: half-even on the exact binary value
    return round(x, places)


def score(text, words, boosters, negators):
    text = text or ""
    toks = [t for t in WS.split(text) if t]
    strip = []
    for tok in toks:
        s = tok.strip(string.punctuation)
        strip.append(s if s else tok)
    low = [s.lower() for s in strip]
    has_lower = text != text.upper()
    but = low.index("but") if "but" in low else None
    vals = []
    for i, x in enumerate(low):
        v = words.get(x)
        if v is not None:
            tok = strip[i]
            if tok == tok.upper() and tok != tok.lower() and has_lower:
                v = v + 0.733 if v > 0 else v - 0.733
            b = 0.0
            for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - d >= 0:
                    b += boosters.get(low[i - d], 0.0) * damp
            v = v - b if v < 0 else v + b
            if any(i - d >= 0 and low[i - d] in negators for d in (1, 2, 3)):
                v *= -0.74
            if but is not None:
                if i < but:
                    v *= 0.5
                elif i > but:
                    v *= 1.5
        vals.append(v)
    s = sum(v for v in vals if v is not None)
    ep = min(text.count("!"), 4) * 0.292
    if s > 0:
        s += ep
    elif s < 0:
        s -= ep
    compound = _half_even(s / math.sqrt(s * s + 15), 4) if s else 0.0
    pos = sum(v + 1 for v in vals if v is not None and v > 0)
    neg = sum(-v + 1 for v in vals if v is not None and v < 0)
    neu = sum(1 for v in vals if v is None or v == 0)
    if pos > neg:
        pos += ep
    elif neg > pos:
        neg += ep
    total = pos + neg + neu
    if total == 0:
        return compound, 0.0, 0.0, 1.0
    return (compound, _half_even(pos / total, 3), _half_even(neg / total, 3),
            _half_even(neu / total, 3))


def lexicon_dicts(rows):
    words = {r[0].lower(): r[1] for r in rows if r[2] == "word" and r[1] is not None}
    boosters = {r[0].lower(): r[1] for r in rows if r[2] == "booster" and r[1] is not None}
    negators = {r[0].lower() for r in rows if r[2] == "negator"}
    return words, boosters, negators
