"""Text normalization that reverses obfuscation used to evade word filters, such as homoglyphs and leetspeak."""

from __future__ import annotations

import re
import string
import unicodedata

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Soft hyphen, zero-width spaces and joiners, and combining marks left over after NFKC composition.
_INVISIBLE_CODE_POINTS = [
    0xAD,
    0x200B,
    0x200C,
    0x200D,
    0x2060,
    0xFEFF,
    *range(0x300, 0x370),
]
_HOMOGLYPH_TO_ASCII = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TO_ASCII |= dict.fromkeys(_INVISIBLE_CODE_POINTS)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TO_LETTER = bytes.maketrans(b"01345789@$!", b"oieastbgasi")

_NOT_PLAIN_LATIN = re.compile(r"[^\x00-\x7fÀ-ÿ]+")
_WORD_SEPARATORS = re.compile(
    r"[\s\x80-\xbf\u2000-\u2bff\u3000-\u3003\U0001f000-\U0001faff]"
)
_LEETSPEAK_RUN = re.compile(rb"[0-9@$!][0-9@$!]*")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def normalize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words, replacing homoglyphs and leetspeak with plain letters.

    Accents are preserved because they distinguish words in many languages. Standalone numbers are unchanged.
    """
    if not text.isascii():
        nfkc_text = unicodedata.normalize("NFKC", text.decode(errors="ignore"))
        text = _NOT_PLAIN_LATIN.sub(_normalize_homoglyphs, nfkc_text).lower().encode()
    return (
        _LEETSPEAK_RUN.sub(_normalize_leetspeak, text.lower())
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _normalize_homoglyphs(run: re.Match[str]) -> str:
    return _WORD_SEPARATORS.sub(" ", run[0].translate(_HOMOGLYPH_TO_ASCII))


def _normalize_leetspeak(run: re.Match[bytes]) -> bytes:
    """Decode leetspeak adjacent to a letter. At the end of a word, ``!`` and ``$$$`` are treated as punctuation."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TO_LETTER)
    if text[start - 1 : start].isalpha():
        return run[0].rstrip(b"!").partition(b"$$$")[0].translate(
            _LEETSPEAK_TO_LETTER
        ) + b" " * run[0].endswith((b"!", b"$"))
    return run[0]
