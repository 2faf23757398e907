"""Tokenization of post text. Each of these schemes lowercases the text first.

* *Tokens* are delimited by single spaces and keep their punctuation. They are used for lexicon matching.
* *Words* are runs of letters, numbers and underscores. They are used for topic matching.
* *Tags* are words that directly follow ``#`` or ``@``, and include that prefix.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token prefixes that identify short links, URLs, mentions and hashtags.
NOISE_PREFIXES = ("t.", "http", "@", "#")

NEGATORS = ("not", "no", "never")
NEGATING_SUFFIX = "n't"

_WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Emoji sequence components, based on Unicode Technical Standard 51. Any symbol followed by U+FE0F counts as an emoji.
_FLAG_PATTERN = r"[\x{1F1E6}-\x{1F1FF}]{2}"
_KEYCAP_PATTERN = r"[0-9#*]\x{FE0F}?\x{20E3}"
_PICTOGRAPH_CHARS = (
    r"\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{25FD}\x{25FE}\x{2600}-\x{2767}\x{2795}-\x{2797}\x{27B0}\x{27BF}"
    r"\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}\x{1F000}-\x{1F1E5}\x{1F200}-\x{1FAFF}"
)
_MODIFIER_CHARS = r"\x{FE0F}\x{1F3FB}-\x{1F3FF}\x{E0020}-\x{E007F}"
_PICTOGRAPH_PATTERN = rf"(?:[{_PICTOGRAPH_CHARS}]|[\p{{S}}\p{{P}}\x{{2139}}]\x{{FE0F}})[{_MODIFIER_CHARS}]*"
_EMOJI_PATTERN = rf"{_FLAG_PATTERN}|{_KEYCAP_PATTERN}|{_PICTOGRAPH_PATTERN}(?:\x{{200D}}{_PICTOGRAPH_PATTERN})*+"


def split_tokens(text: Column | str) -> Column:
    """Split text into tokens, in order. Consecutive spaces produce empty tokens, which keep their position."""
    return F.split(F.lower(text), " ")


def split_non_empty_tokens(text: Column | str) -> Column:
    """Split text into tokens, dropping the empty ones produced by extra spaces."""
    return F.array_remove(split_tokens(text), "")


def extract_clean_tokens(text: Column | str) -> Column:
    """Split on common whitespace characters, dropping noise tokens and stripping surrounding punctuation."""
    noise_pattern = "|".join(map(re.escape, NOISE_PREFIXES))
    whitespace, alnum = r" \t\r\n\xA0", r"\p{L}\p{N}"
    token_pattern = f"(?:^|[{whitespace}])(?!{noise_pattern})[^{alnum}{whitespace}]*([{alnum}](?:[^{whitespace}]*[{alnum}])?)"
    return F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 1)


def extract_words(text: Column | str) -> Column:
    """Extract all words in order. ``#Palace`` yields the word palace, but ``crystal_palace`` doesn't."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def extract_tags(text: Column | str, signs: str = "#@") -> Column:
    """Extract all hashtags and mentions in order, including those inside a token."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{signs}]{_WORD_PATTERN}"), 0)


def extract_hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags in sorted order."""
    return F.sort_array(F.array_distinct(extract_tags(text, "#")))


def extract_emoji(text: Column | str) -> Column:
    """Extract the distinct emoji. A flag, keycap, ZWJ or skin tone sequence counts as one emoji."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_EMOJI_PATTERN), 0))


def is_noise(token: Column, prefixes: Sequence[str] = NOISE_PREFIXES) -> Column:
    """Return whether a token is empty or starts with one of ``prefixes``."""
    return reduce(
        operator.or_, [token.startswith(prefix) for prefix in prefixes], token == ""
    )


def is_alphabetic(token: Column) -> Column:
    """Return whether a token contains only letters, in any script."""
    return token.rlike(r"^\p{L}+\z")


def is_negator(token: Column) -> Column:
    """Return whether a token negates the next few tokens."""
    return token.isin(*NEGATORS) | token.endswith(NEGATING_SUFFIX)


def contains_all_words(text_words: Column | str, phrase_words: Column | str) -> Column:
    """Return whether ``text_words`` contains all of ``phrase_words``, in any order."""
    return F.size(F.array_except(phrase_words, text_words)) == 0


def matches_phrase(text: Column | str, phrase: str) -> Column:
    """Return whether ``text`` contains every word of ``phrase``. A phrase without words matches nothing."""
    phrase_words = extract_words(F.lit(phrase))
    # Most texts fail this substring check, which is far cheaper than extracting their words.
    prefilter = F.contains(F.lower(text), F.get(phrase_words, 0))
    return F.coalesce(
        prefilter
        & (F.size(phrase_words) > 0)
        & contains_all_words(extract_words(text), phrase_words),
        F.lit(False),
    )


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of ``text``, for jobs that only compare texts for equality."""
    return F.unhex(F.sha2(text, 256))
