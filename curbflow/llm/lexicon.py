"""Match a weighted lexicon with Aho-Corasick against text that is normalised to remove obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick

# Digits and Cyrillic, Greek and phonetic letters that resemble a Latin letter. 1 can mean i or l, so l also maps to i.
HOMOGLYPHS = {
    "a": "4аАαΑɑ",
    "b": "8ВвΒβЬь",
    "c": "сСϲϹ",
    "d": "ԁđĐ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНнΗ",
    "i": "1lLłŁıіІιΙӏӀ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝո",
    "o": "0оОοΟøØ",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "г",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Symbols that substitute for a letter when they appear in a word.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i", "|": "i"}

# Word count at which length normalisation starts to reduce match strength.
PIVOT_WORDS = 200

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = [
    unicodedata.normalize("NFD", char)[0] if char in _ACCENTED else char
    for char in map(chr, range(256))
]
_EXCEPTION = -1
_SYMBOL_TRANSLATION_TABLE = str.maketrans(SYMBOL_SUBSTITUTIONS)
# Match one or two symbols before a letter, or dollar signs after one. Longer runs are ignored as decorative.
_IN_WORD_SYMBOL_PATTERN = re.compile(
    r"[@$!|](?<![@$!|]{2})(?:[@$!|]?(?=\w)|(?<=\w\$)\$?(?![@$]))"
)
_NUMBER_PATTERN = re.compile(r"[0-9](?<!\w[0-9])[0-9]*\b")


@dataclass(frozen=True)
class Lexicon:
    """Linear model in which log-odds are ``bias`` plus the weighted sum of term strengths; see :class:`Matcher`.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. Matches contained in one of the
    ``exceptions`` are ignored. Unaccented terms are accent-insensitive, while accented terms require the same accents.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: tuple[str, ...] = ()


class CharacterFoldingTable(dict):
    """Lazy translation table that folds case and homoglyphs and strips invisible characters and combining marks.

    Accented Latin-1 letters are preserved because they distinguish words.
    """

    def __missing__(self, code_point: int) -> str:
        char = self._twin(chr(code_point))
        decomposed = (
            char if char.lower() in _ACCENTED else unicodedata.normalize("NFKD", char)
        )
        self[code_point] = folded = "".join(map(self._fold_part, decomposed))
        return folded

    def words(self, text: str) -> list[str]:
        """Split ``text`` into normalised words. Numbers are dropped so that 455, for example, isn't read as leetspeak."""
        substituted = _IN_WORD_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_SYMBOL_TRANSLATION_TABLE),
            unicodedata.normalize("NFC", text),
        )
        return _NUMBER_PATTERN.sub(" ", substituted).translate(self).split()

    def _fold_part(self, char: str) -> str:
        category = unicodedata.category(char)
        if category[0] == "M" or category == "Cf":
            return ""
        return (
            "".join(map(self._twin, self._twin(char).casefold()))
            if category[0] in "LN"
            else " "
        )

    @staticmethod
    def _twin(char: str) -> str:
        return _HOMOGLYPH_TO_LETTER.get(char, char)


class Matcher:
    """Finds all terms and exceptions in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self.folding = CharacterFoldingTable()
        self.automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((_EXCEPTION, phrase) for phrase in exceptions),
        ]:
            if words := self.folding.words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                key = pattern.translate(_UNACCENTED)
                self.automaton.add_word(
                    key,
                    [*self.automaton.get(key, ()), (term_id, pattern, key == pattern)],
                )
        self.automaton.make_automaton()

    def strengths(self, text: str) -> dict[int, float]:
        """Return the strength of each term that matches outside an exception, keyed by its index in ``terms``.

        Strength is log-scaled term frequency with square-root length normalisation. This keeps a repeated word or an
        isolated match in a long text from dominating the score, and limits the effect of padding with benign text.
        """
        words = self.folding.words(text)
        counts, exception_end = Counter(), 0
        for _, term_id, end in sorted(self._matches(f" {' '.join(words)} ")):
            if term_id == _EXCEPTION:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        norm = math.sqrt(1 + len(words) / PIVOT_WORDS)
        return {
            term_id: math.log2(1 + count) / norm for term_id, count in counts.items()
        }

    def _matches(self, folded: str) -> Iterator[tuple[int, int, int]]:
        for last_index, entries in (
            self.automaton.iter(folded.translate(_UNACCENTED))
            if len(self.automaton)
            else ()
        ):
            for term_id, pattern, ignore_accents in entries:
                start = last_index + 1 - len(pattern)
                if ignore_accents or folded.startswith(pattern, start):
                    yield start, term_id, last_index + 1
