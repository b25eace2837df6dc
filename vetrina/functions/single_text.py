"""The analysis of one text on its own: the per-row form of the corpus analysis.

Used for a single query string (a parameter, not data) and inside the ``term_vector`` SQL
function.  It applies exactly the steps of ``vetrina.operators.analysis``: the Unicode word
pattern, stop words, the digit rule, both stemmers, counting and the 50-term cap.
"""

from __future__ import annotations

from collections import Counter

TERM_CAP = 50


def analyse_text(text: str | None, stop_words: frozenset, cache: dict, cap: int = TERM_CAP) -> list[dict]:
    """The capped term vector of one text (the per-row form of the corpus analysis)."""
    import regex

    from vetrina.functions.stemmers import stem_token

    if text is None:
        return []
    stems = []
    for token in regex.findall(r"[\p{L}\p{N}_]+", text.lower()):
        if token in stop_words or regex.fullmatch(r"[0-9]+", token):
            continue
        stem = cache.get(token)
        if stem is None:
            stem = cache[token] = stem_token(token)[1]
        stems.append(stem)
    counts = Counter(stems)
    first = {}
    for pos, s in enumerate(stems):
        first.setdefault(s, pos)
    ranked = sorted(counts, key=lambda s: (-counts[s], first[s]))[:cap]
    return [{"term": s, "tf": counts[s]} for s in ranked]


def query_vector(text: str | None, stop_words) -> tuple[list[tuple[str, int]], int]:
    """(term, tf) pairs of one text and the sum of squared counts."""
    vec = [(e["term"], e["tf"]) for e in analyse_text(text, frozenset(stop_words), {})]
    return vec, sum(tf * tf for _, tf in vec)
