"""Suffix-stripping stemmers for single tokens.

Two published algorithms, applied one after the other to every token of the catalogue
vocabulary: the Snowball Italian stemmer and Porter's original English algorithm ("An
algorithm for suffix stripping", 1980).  Both work on one lower-case word at a time and are
only ever called on the distinct vocabulary of a corpus, never per occurrence.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------------------------
# Snowball Italian
# ---------------------------------------------------------------------------------------------

_IT_VOWELS = "aeiouàèìòù"

# Attached pronouns (step 0), and the gerund / infinitive endings they must follow.
_IT_PRONOUNS = (
    "ci gli la le li lo mi ne si ti vi sene gliela gliele glieli glielo gliene "
    "mela mele meli melo mene tela tele teli telo tene cela cele celi celo cene "
    "vela vele veli velo vene"
).split()
_IT_PRONOUN_DELETE_AFTER = ("ando", "endo")
_IT_PRONOUN_TO_E_AFTER = ("ar", "er", "ir")

# Standard suffixes (step 1), grouped by the action taken.
_IT_STD_R2_DELETE = (
    "anza anze ico ici ica ice iche ichi ismo ismi abile abili ibile ibili ista iste isti "
    "istà istè istì oso osi osa ose mente atrice atrici ante anti"
).split()
_IT_STD_AZIONE = "azione azioni atore atori".split()
_IT_STD_LOGIA = "logia logie".split()
_IT_STD_UZIONE = "uzione uzioni usione usioni".split()
_IT_STD_ENZA = "enza enze".split()
_IT_STD_AMENTO = "amento amenti imento imenti".split()
_IT_STD_AMENTE = ["amente"]
_IT_STD_ITA = ["ità"]
_IT_STD_IVO = "ivo ivi iva ive".split()
_IT_STD_ALL = (_IT_STD_R2_DELETE + _IT_STD_AZIONE + _IT_STD_LOGIA + _IT_STD_UZIONE + _IT_STD_ENZA
               + _IT_STD_AMENTO + _IT_STD_AMENTE + _IT_STD_ITA + _IT_STD_IVO)

# Verb suffixes (step 2), deleted when they lie in RV.
_IT_VERB = (
    "ammo ando ano are arono asse assero assi assimo ata ate ati ato ava avamo avano avate "
    "avi avo emmo enda ende endi endo erà erai eranno ere erebbe erebbero erei eremmo eremo "
    "ereste eresti erete erò erono essero ete eva evamo evano evate evi evo iamo immo irà "
    "irai iranno ire irebbe irebbero irei iremmo iremo ireste iresti irete irò irono isca "
    "iscano isce isci isco iscono issero ita ite iti ito iva ivamo ivano ivate ivi ivo ono "
    "uta ute uti uto ar ir"
).split()

# Final vowels removed in step 3a.
_IT_FINAL_VOWELS = "aeioàèìò"

_IT_ACUTE_TO_GRAVE = str.maketrans("áéíóú", "àèìòù")


def _longest_suffix(word: str, suffixes, start: int = 0) -> str | None:
    """The longest of ``suffixes`` that ends ``word`` and begins at or after ``start``."""
    best = None
    for s in suffixes:
        if word.endswith(s) and len(word) - len(s) >= start and (best is None or len(s) > len(best)):
            best = s
    return best


def _it_regions(w: str) -> tuple[int, int, int]:
    n = len(w)

    def is_v(i: int) -> bool:
        return w[i] in _IT_VOWELS

    rv = n
    if n >= 2:
        if is_v(0) and not is_v(1):
            for i in range(2, n):
                if is_v(i):
                    rv = i + 1
                    break
        elif is_v(0) and is_v(1):
            for i in range(2, n):
                if not is_v(i):
                    rv = i + 1
                    break
        elif not is_v(0) and not is_v(1):
            for i in range(2, n):
                if is_v(i):
                    rv = i + 1
                    break
        else:
            rv = 3 if n >= 3 else n

    def after_vowel_consonant(start: int) -> int:
        for i in range(start + 1, n):
            if not is_v(i) and is_v(i - 1):
                return i + 1
        return n

    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1) if r1 < n else n
    return rv, r1, r2


def italian_stem(word: str) -> str:
    """Stem one lower-case word with the Snowball Italian algorithm."""
    if not word:
        return word
    w = word.translate(_IT_ACUTE_TO_GRAVE)
    # Prelude: 'qu' keeps its u as a consonant; i and u between vowels become consonants.
    w = w.replace("qu", "qU")
    chars = list(w)
    for i in range(1, len(chars) - 1):
        if chars[i - 1] in _IT_VOWELS and chars[i + 1] in _IT_VOWELS:
            if chars[i] == "u":
                chars[i] = "U"
            elif chars[i] == "i":
                chars[i] = "I"
    w = "".join(chars)
    rv, r1, r2 = _it_regions(w)

    # Step 0: attached pronouns after a gerund or an infinitive in RV.
    pron = _longest_suffix(w, _IT_PRONOUNS)
    if pron:
        stem = w[: len(w) - len(pron)]
        before = _longest_suffix(stem, _IT_PRONOUN_DELETE_AFTER + _IT_PRONOUN_TO_E_AFTER)
        if before and len(stem) - len(before) >= rv:
            w = stem if before in _IT_PRONOUN_DELETE_AFTER else stem + "e"

    # Step 1: standard suffixes; step 2 runs only when step 1 removed nothing.
    removed = False
    suf = _longest_suffix(w, _IT_STD_ALL)
    if suf:
        pos = len(w) - len(suf)
        if suf in _IT_STD_R2_DELETE:
            if pos >= r2:
                w, removed = w[:pos], True
        elif suf in _IT_STD_AZIONE:
            if pos >= r2:
                w, removed = w[:pos], True
                if w.endswith("ic") and len(w) - 2 >= r2:
                    w = w[:-2]
        elif suf in _IT_STD_LOGIA:
            if pos >= r2:
                w, removed = w[:pos] + "log", True
        elif suf in _IT_STD_UZIONE:
            if pos >= r2:
                w, removed = w[:pos] + "u", True
        elif suf in _IT_STD_ENZA:
            if pos >= r2:
                w, removed = w[:pos] + "ente", True
        elif suf in _IT_STD_AMENTO:
            if pos >= rv:
                w, removed = w[:pos], True
        elif suf in _IT_STD_AMENTE:
            if pos >= r1:
                w, removed = w[:pos], True
                inner = _longest_suffix(w, ("iv", "os", "ic", "abil"))
                if inner and len(w) - len(inner) >= r2:
                    w = w[: len(w) - len(inner)]
                    if inner == "iv" and w.endswith("at") and len(w) - 2 >= r2:
                        w = w[:-2]
        elif suf in _IT_STD_ITA:
            if pos >= r2:
                w, removed = w[:pos], True
                inner = _longest_suffix(w, ("abil", "ic", "iv"))
                if inner and len(w) - len(inner) >= r2:
                    w = w[: len(w) - len(inner)]
        elif suf in _IT_STD_IVO:
            if pos >= r2:
                w, removed = w[:pos], True
                if w.endswith("at") and len(w) - 2 >= r2:
                    w = w[:-2]
                    if w.endswith("ic") and len(w) - 2 >= r2:
                        w = w[:-2]
    if not removed:
        verb = _longest_suffix(w, _IT_VERB, start=rv)
        if verb:
            w = w[: len(w) - len(verb)]

    # Step 3a: a final vowel in RV, then an 'i' before it in RV.
    if w and w[-1] in _IT_FINAL_VOWELS and len(w) - 1 >= rv:
        w = w[:-1]
        if w.endswith("i") and len(w) - 1 >= rv:
            w = w[:-1]
    # Step 3b: final 'ch' / 'gh' in RV lose the h.
    if (w.endswith("ch") or w.endswith("gh")) and len(w) - 2 >= rv:
        w = w[:-1]
    return w.replace("I", "i").replace("U", "u")


# ---------------------------------------------------------------------------------------------
# Porter (1980)
# ---------------------------------------------------------------------------------------------

def _consonants(w: str) -> list[bool]:
    """Per letter: is it a consonant?  'y' is one unless it follows a consonant."""
    flags: list[bool] = []
    for i, c in enumerate(w):
        if c in "aeiou":
            flags.append(False)
        elif c == "y":
            flags.append(i == 0 or not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    flags = _consonants(stem)
    m, i, n = 0, 0, len(flags)
    while i < n and flags[i]:
        i += 1
    while i < n:
        while i < n and not flags[i]:
            i += 1
        if i >= n:
            break
        while i < n and flags[i]:
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonants(w)[-1]


def _cvc(w: str) -> bool:
    if len(w) < 3:
        return False
    flags = _consonants(w)
    return flags[-3] and not flags[-2] and flags[-1] and w[-1] not in "wxy"


# Step 2, 3 and 4 rules of the paper: (suffix, replacement).
_PORTER_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_PORTER_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
    ("ness", ""),
]
_PORTER_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest_rule(w: str, rules):
    best = None
    for rule in rules:
        suffix = rule[0] if isinstance(rule, tuple) else rule
        if w.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = (suffix, rule[1] if isinstance(rule, tuple) else "")
    return best


def porter_stem(word: str) -> str:
    """Stem one lower-case word with Porter's 1980 algorithm, as the paper gives it."""
    w = word
    if not w:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    second_or_third = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, second_or_third = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, second_or_third = w[:-3], True
    if second_or_third:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Step 2 and 3
    for rules in (_PORTER_STEP2, _PORTER_STEP3):
        hit = _longest_rule(w, rules)
        if hit and _measure(w[: len(w) - len(hit[0])]) > 0:
            w = w[: len(w) - len(hit[0])] + hit[1]
    # Step 4
    hit = _longest_rule(w, _PORTER_STEP4)
    if hit:
        stem = w[: len(w) - len(hit[0])]
        if _measure(stem) > 1 and (hit[0] != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem_token(token: str) -> tuple[str, str]:
    """(Italian stem, Italian-then-English stem) of one token."""
    it = italian_stem(token)
    return it, porter_stem(it)
