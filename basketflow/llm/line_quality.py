"""Line-first cleaning: drop bad lines, then drop documents that lost too much text.

Each line is held against punctuation, navigation and boilerplate rules. Lines that
fail a rule are removed; a document of which too few words remain is rejected. A
null, empty or blank text has no words, so it is rejected for being too short.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from basketflow.llm.texts import Words, covered, documents_of, map_documents

# Phrases (lower case) of cookie banners, legal footers and page furniture: English, German, French, Spanish.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript",
    "javascript is disabled", "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content",
    "terms of service", "terms of use", "we use cookies",
    "alle cookies akzeptieren", "alle rechte vorbehalten", "wir verwenden cookies", "zum inhalt springen",
    "accepter tous les cookies", "aller au contenu principal", "nous utilisons des cookies", "tous droits réservés",
    "aceptar todas las cookies", "ir al contenido principal", "todos los derechos reservados", "utilizamos cookies",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; a line that breaks one is removed."""

    boilerplate: tuple[str, ...] = BOILERPLATE
    # Navigation: separators between links, as a share of the line's words.
    separator_share: float = 0.2
    # Punctuation: words that end in a run of marks ("so!!", "of%%%"), as a share of the line's words.
    marked_share: float = 0.3
    # Characters that close a sentence, in Latin, Greek, East Asian, Indic, Arabic, Armenian, Ethiopic, Khmer,
    # Burmese and Tibetan script; a line of this many words must hold one of them.
    closing: str = ".!?:;…·。．｡！？：；।॥؟۔؛։።፧៖។៕။།"
    open_line_words: int = 40
    # The least share of its words that a document must keep.
    least_kept: float = 0.5


# Marks between the links of a menu, each standing alone between spaces.
SEPARATORS = tuple(f" {mark} ".encode() for mark in "|>/-»›•·")
MARKS = b"!#$%&*=~^_?"
NOT_ASCII = bytes(range(0x80, 0x100))
MARKED_WORD = re.compile(rb"[!#$%&*=~^_?]{2,}(?!\S)")


def line_checker(rules: LineRules):
    """Returns a function that takes a text and gives the test of its lines.

    Rules that no line of the text can break are left out of that test.
    """
    phrases = [p.encode() for p in rules.boilerplate]
    closing = re.compile("|".join(map(re.escape, rules.closing)).encode())

    def tests_of(text: bytes):
        lower = text.lower()
        found = [p for p in phrases if p in lower]
        separators = [s for s in SEPARATORS if s in text]
        marked = len(text.translate(None, MARKS)) < len(text)
        # Scripts that close sentences with a space alone, like Thai, have no marks to look for.
        unclosed = 2 * len(text.translate(None, NOT_ASCII)) < len(text) and not closing.search(text)

        def broken(line: bytes, n_words: int) -> bool:
            if found and any(p in line.lower() for p in found):
                return True
            if separators and sum(map(line.count, separators)) > max(1, rules.separator_share * n_words):
                return True
            if marked and len(MARKED_WORD.findall(line)) > max(1, rules.marked_share * n_words):
                return True
            return n_words >= rules.open_line_words and not unclosed and not closing.search(line)

        return broken

    return tests_of


def clean_lines(documents: DataFrame, rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """Per document: the cleaned text, word and repetition counts, and whether it stays.

    ``n_repeat_words`` counts words inside five-word runs that occur twice or more in
    the text. A document fails the base rules with fewer than 10 words or more than a
    fifth of its words repeated so. Blank lines are kept and cost nothing.
    """

    def open_task():
        tests_of = line_checker(rules)

        def evaluate(text: bytes) -> tuple:
            words = text.split()
            n = len(words)
            chars = sum(map(len, words)) - continuation_bytes(text)
            repeated = 0
            if n > REPEAT_WINDOW:
                hashes = Words(words).windows(REPEAT_WINDOW)
                ordered = np.sort(hashes)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                if len(twice):
                    repeated = int(covered(np.flatnonzero(np.isin(hashes, twice)), REPEAT_WINDOW, n).sum())
            broken = tests_of(text)
            seen, copies, lost, left = set(), 0, 0, []
            for line in text.split(b"\n"):
                in_line = len(line.split())
                if in_line:
                    copies += line in seen
                    seen.add(line)
                    if broken(line, in_line):
                        lost += in_line
                        continue
                left.append(line)
            failed = n < 10 or 100 * repeated > 20 * n
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            kept = not failed and n - lost >= rules.least_kept * n
            row = (n, chars, symbols, copies, repeated, lost, failed, kept)
            return (*row, b"\n".join(left).decode("utf-8", "replace")) if with_text else row

        return evaluate

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_lost_words long, base_failed boolean, kept boolean"
    )
    return map_documents(documents, columns + (", clean_text string" if with_text else ""), open_task)


CONTINUATION = bytes(range(0x80, 0xC0))


def continuation_bytes(text: bytes) -> int:
    """Bytes that continue a character, so that characters are bytes less these."""
    return 0 if text.isascii() else len(text) - len(text.translate(None, CONTINUATION))


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the verdict of line-first cleaning for every document."""
    return clean_lines(documents_of(spark, folder), with_text=False)
