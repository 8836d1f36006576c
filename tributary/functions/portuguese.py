"""A light Brazilian Portuguese stemmer in the style of Orengo and Huyck (2001).

Steps, each a list of (suffix, minimum stem length, replacement) tried longest first:
plural, feminine, adverb, augmentative/diminutive, noun suffix, verb suffix (only when no
noun suffix matched), final vowel (only when neither matched), then accent folding.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

PLURAL = [("ns", 1, "m"), ("ões", 3, "ão"), ("ães", 1, "ão"), ("ais", 1, "al"), ("éis", 2, "el"),
          ("eis", 2, "el"), ("óis", 2, "ol"), ("is", 2, "il"), ("les", 3, "l"), ("res", 3, "r"),
          ("s", 2, "")]
FEMININE = [("ona", 3, "ão"), ("ora", 3, "or"), ("inha", 3, "inho"), ("esa", 3, "ês"),
            ("osa", 3, "oso"), ("íaca", 3, "íaco"), ("ica", 3, "ico"), ("ada", 2, "ado"),
            ("ida", 3, "ido"), ("ída", 3, "ido"), ("ima", 3, "imo"), ("iva", 3, "ivo"),
            ("eira", 3, "eiro"), ("ã", 2, "ão")]
ADVERB = [("mente", 4, "")]
AUGMENTATIVE = [("díssimo", 5, ""), ("abilíssimo", 5, ""), ("íssimo", 3, ""), ("ésimo", 3, ""),
                ("érrimo", 4, ""), ("zinho", 2, ""), ("quinho", 4, "c"), ("uinho", 4, ""),
                ("adinho", 3, ""), ("inho", 3, ""), ("alhão", 4, ""), ("uça", 4, ""), ("aço", 4, ""),
                ("adão", 4, ""), ("ázio", 3, ""), ("arraz", 4, ""), ("arra", 3, ""), ("zão", 2, ""),
                ("ão", 3, "")]
NOUN = [("encialista", 4, ""), ("alista", 5, ""), ("agem", 3, ""), ("iamento", 4, ""),
        ("amento", 3, ""), ("imento", 3, ""), ("mento", 6, ""), ("alizado", 4, ""),
        ("atizado", 4, ""), ("izado", 5, ""), ("ativo", 4, ""), ("tivo", 4, ""), ("ivo", 4, ""),
        ("ado", 2, ""), ("ido", 3, ""), ("ador", 3, ""), ("edor", 3, ""), ("idor", 4, ""),
        ("atória", 5, ""), ("tor", 3, ""), ("or", 2, ""), ("abilidade", 5, ""), ("icionista", 4, ""),
        ("cionista", 5, ""), ("ionista", 5, ""), ("ionar", 5, ""), ("ional", 4, ""), ("ência", 3, ""),
        ("ância", 4, ""), ("edouro", 3, ""), ("queiro", 3, "c"), ("eiro", 3, ""), ("oso", 3, ""),
        ("alizaç", 5, ""), ("ismo", 3, ""), ("izaç", 5, ""), ("aç", 3, ""), ("iç", 3, ""),
        ("ário", 3, ""), ("ério", 6, ""), ("ês", 4, ""), ("eza", 3, ""), ("ez", 4, ""),
        ("esco", 4, ""), ("ante", 2, ""), ("ástico", 4, ""), ("ático", 3, ""), ("ico", 4, ""),
        ("ividade", 5, ""), ("idade", 5, ""), ("oria", 4, ""), ("encial", 5, ""), ("ista", 4, ""),
        ("quice", 4, "c"), ("ice", 4, ""), ("íaco", 3, ""), ("ente", 4, ""), ("inal", 3, ""),
        ("ano", 4, ""), ("ável", 2, ""), ("ível", 3, ""), ("ura", 4, ""), ("ual", 3, ""),
        ("ial", 3, ""), ("al", 4, "")]
VERB = [("aríamo", 2, ""), ("ássemo", 2, ""), ("eríamo", 2, ""), ("êssemo", 2, ""),
        ("iríamo", 3, ""), ("íssemo", 3, ""), ("áramo", 2, ""), ("árei", 2, ""), ("aremo", 2, ""),
        ("ariam", 2, ""), ("aríei", 2, ""), ("ássei", 2, ""), ("assem", 2, ""), ("ávamo", 2, ""),
        ("êramo", 3, ""), ("eremo", 3, ""), ("eriam", 3, ""), ("eríei", 3, ""), ("êssei", 3, ""),
        ("essem", 3, ""), ("íramo", 3, ""), ("iremo", 3, ""), ("iriam", 3, ""), ("iríei", 3, ""),
        ("íssei", 3, ""), ("issem", 3, ""), ("ando", 2, ""), ("endo", 3, ""), ("indo", 3, ""),
        ("ondo", 3, ""), ("aram", 2, ""), ("arão", 2, ""), ("arde", 2, ""), ("arei", 2, ""),
        ("arem", 2, ""), ("aria", 2, ""), ("armo", 2, ""), ("asse", 2, ""), ("aste", 2, ""),
        ("avam", 2, ""), ("ávei", 2, ""), ("eram", 3, ""), ("erão", 3, ""), ("erde", 3, ""),
        ("erei", 3, ""), ("êrei", 3, ""), ("erem", 3, ""), ("eria", 3, ""), ("ermo", 3, ""),
        ("esse", 3, ""), ("este", 3, ""), ("íamo", 3, ""), ("iram", 3, ""), ("íram", 3, ""),
        ("irão", 2, ""), ("irde", 2, ""), ("irei", 3, ""), ("irem", 3, ""), ("iria", 3, ""),
        ("irmo", 3, ""), ("isse", 3, ""), ("iste", 4, ""), ("iava", 4, ""), ("amo", 2, ""),
        ("iona", 3, ""), ("ara", 2, ""), ("ará", 2, ""), ("are", 2, ""), ("ava", 2, ""),
        ("emo", 2, ""), ("era", 3, ""), ("erá", 3, ""), ("ere", 3, ""), ("iam", 3, ""),
        ("íei", 3, ""), ("imo", 3, ""), ("ira", 3, ""), ("irá", 3, ""), ("ire", 3, ""),
        ("omo", 3, ""), ("ai", 2, ""), ("am", 2, ""), ("ear", 4, ""), ("ar", 2, ""), ("uei", 3, ""),
        ("ei", 3, ""), ("em", 2, ""), ("er", 2, ""), ("eu", 3, ""), ("ia", 3, ""), ("ir", 3, ""),
        ("iu", 3, ""), ("ou", 3, ""), ("i", 3, "")]
VOWEL = [("a", 3, ""), ("e", 3, ""), ("o", 3, "")]


def _apply(word: str, rules) -> tuple[str, bool]:
    for suffix, min_stem, repl in sorted(rules, key=lambda r: -len(r[0])):
        if word.endswith(suffix) and len(word) - len(suffix) >= min_stem:
            return word[: -len(suffix)] + repl, True
    return word, False


def fold_accents(word: str) -> str:
    """Remove combining marks after canonical decomposition (é to e, ç to c)."""
    decomposed = unicodedata.normalize("NFD", word)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    if len(word) < 3:
        return fold_accents(word)
    w = word
    if w.endswith("s"):
        w, _ = _apply(w, PLURAL)
    if w.endswith("a") or w.endswith("ã"):
        w, _ = _apply(w, FEMININE)
    w, _ = _apply(w, ADVERB)
    w, _ = _apply(w, AUGMENTATIVE)
    w, noun = _apply(w, NOUN)
    verb = False
    if not noun:
        w, verb = _apply(w, VERB)
    if not noun and not verb:
        w, _ = _apply(w, VOWEL)
    return fold_accents(w)
