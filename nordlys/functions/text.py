"""Rule-based word extraction for English and Finnish text.

A language is a set of letters, the one-letter words it accepts and an optional banned
substring. Tokens are cut on the space character only, then either cleaned (characters
outside the alphabet and the hyphen are deleted) or, in strict mode, discarded when they
hold any such character; then lower-cased and validated. Everything is a regular Spark
expression, so tokenizing stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HYPHEN = "-"


@dataclass(frozen=True)
class LanguageRules:
    """How words of one language are recognised."""

    language: str
    letters: str
    one_letter_words: tuple[str, ...] = ()
    banned: str | None = None

    @property
    def all_letters(self) -> str:
        return self.letters + self.letters.upper()

    def allowed_class(self, negate: bool = False) -> str:
        """A Java regex character class of the letters (both cases) and the hyphen."""
        body = "".join(_escape_class_char(c) for c in self.all_letters) + r"\-"
        return f"[{'^' if negate else ''}{body}]"


def _escape_class_char(c: str) -> str:
    return "\\" + c if c in "\\[]^-&" else c


# English: the letters a-z; "a" and "i" are the only one-letter words.
ENGLISH = LanguageRules("English", "abcdefghijklmnopqrstuvwxyz", ("a", "i"))
# Finnish: a-z plus å, ä and ö; no one-letter words; words containing "wiki" are dropped.
FINNISH = LanguageRules("Finnish", "abcdefghijklmnopqrstuvwxyzåäö", (), "wiki")

# Which rules apply to the text of a language tag.
RULES_BY_TAG = {"en": ENGLISH, "fi": FINNISH}

LENIENT, STRICT = "lenient", "strict"


def split_tokens(text: Column) -> Column:
    """An array of the pieces of ``text`` between single space characters (U+0020).

    Tabs, carriage returns and other spaces stay inside tokens.
    """
    return F.split(text, " ", -1)


def strip_foreign(token: Column, rules: LanguageRules, keep_spaces: bool = False) -> Column:
    """Delete every character that is not an allowed letter or a hyphen (nor, with
    ``keep_spaces``, a space)."""
    body = rules.allowed_class()[1:-1] + (" " if keep_spaces else "")
    return F.regexp_replace(token, f"[^{body}]", "")


def clean_line(text: Column, rules: LanguageRules, mode: str = LENIENT) -> Column:
    """Clean every token of a line at once, keeping the spaces between tokens.

    Deleting foreign characters never touches a space, so splitting the cleaned line on
    spaces gives exactly the cleaned tokens: one regular-expression pass per line instead
    of one per token. In strict mode every token (maximal run of non-space characters)
    holding a foreign character is blanked; the look-behind anchors the match at a token
    start, so each token is scanned once.
    """
    body = rules.allowed_class()[1:-1]
    if mode == LENIENT:
        kept = F.regexp_replace(text, f"[^{body} ]", "")
    elif mode == STRICT:
        kept = F.regexp_replace(text, f"(?<![^ ])(?=[^ ]*[^{body} ])[^ ]+", "")
    else:
        raise ValueError(f"mode must be {LENIENT!r} or {STRICT!r}, not {mode!r}")
    return F.lower(kept)


def is_valid_word(word: Column, rules: LanguageRules) -> Column:
    """Non-empty, no hyphen at either end, no doubled hyphen, no banned substring, and
    longer than one letter unless the language lists it."""
    cond = (
        (F.length(word) > 0)
        & ~word.startswith(HYPHEN)
        & ~word.endswith(HYPHEN)
        & ~word.contains(HYPHEN + HYPHEN)
    )
    if rules.banned:
        cond = cond & ~word.contains(rules.banned)
    single = F.length(word) > 1
    if rules.one_letter_words:
        single = single | word.isin(*rules.one_letter_words)
    return cond & single
