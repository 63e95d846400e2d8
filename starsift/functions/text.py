"""Unicode-aware trimming, noise removal and tokenisation of review texts.

Java's ``\\w`` and ``\\s`` match only ASCII, so they would split "niño" and miss no-break spaces.
Every pattern runs in time linear in the text length.
"""

from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: six control characters plus the separators, the highest of which is U+3000.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char for char in map(chr, range(0x3001)) if category(char).startswith("Z")
)

# Character class contents: Unicode whitespace and word characters (letters, numbers, underscore).
_SPACE = r"\p{IsWhite_Space}"
_WORD = r"\p{L}\p{N}_"

# Prefix and body pattern for links, mentions and hashtags, in removal order.
_MARKUP_PATTERNS = {"http": rf"[^{_SPACE}]+", "@": rf"[{_WORD}]+", "#": rf"[{_WORD}]+"}

# A run of special characters and whitespace, unless it is a single whitespace character.
_SEPARATOR_CHAR = rf"[^{_WORD}!?.,]"
_NOISE_PATTERN = rf"{_SEPARATOR_CHAR}(?:{_SEPARATOR_CHAR}++|(?<!{_SPACE}))"

_NON_SPACE = rf"[^{_SPACE}]"
_NON_SPACE_NON_PUNCT = rf"[^{_SPACE}\p{{P}}]"
# A token without leading and trailing punctuation, if at least three characters remain.
_TOKEN_CORE = rf"{_NON_SPACE_NON_PUNCT}{_NON_SPACE}+{_NON_SPACE_NON_PUNCT}"
# Fast path that avoids backtracking: most tokens are just letters followed by a space.
_LETTERS = r"\p{L}++(?= )"
_SENTIMENT_TOKEN = rf"(?:\p{{P}}++(?={_TOKEN_CORE}))?({_LETTERS}|{_TOKEN_CORE}|{_NON_SPACE}+)(?: |{_NON_SPACE}*+)"

MIN_WORD_LENGTH = 3


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(text.rlike(_NON_SPACE), F.lit(False))


def _strip_markup(text: Column) -> Column:
    """Replace links, mentions and hashtags with spaces.

    Most reviews have no markup, so a substring check lets them skip the three regex passes.
    """
    stripped, has_markup = text, F.lit(False)
    for prefix, body_pattern in _MARKUP_PATTERNS.items():
        stripped = F.regexp_replace(stripped, prefix + body_pattern, " ")
        has_markup |= text.contains(prefix)
    return F.when(has_markup, stripped).otherwise(text)


def strip_noise(text: Column) -> Column:
    """Remove links, mentions, hashtags and special characters. Null becomes an empty string.

    Case, accents and ``!?.,`` are preserved.
    """
    return F.coalesce(
        trim(F.regexp_replace(_strip_markup(text), _NOISE_PATTERN, " ")), F.lit("")
    )


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase each token. Lowercasing the text before splitting could shift token boundaries."""
    return F.transform(tokens, lambda token: F.lower(token))


def word_tokens(text: Column) -> Column:
    """Extract lowercased runs of word characters, ignoring links, mentions and hashtags."""
    return lowercase_tokens(
        F.regexp_extract_all(_strip_markup(text), F.lit(f"[{_WORD}]+"), 0)
    )


def sentiment_tokens(text: Column) -> Column:
    """Split on whitespace and strip each token's surrounding punctuation, preserving case.

    A token is left intact if fewer than three characters would remain, which preserves emoticons.
    """
    return F.regexp_extract_all(text, F.lit(_SENTIMENT_TOKEN), 1)


def distinct_words(text: Column) -> Column:
    """Extract the distinct lowercased runs of at least three letters."""
    words = lowercase_tokens(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    return F.array_distinct(
        F.filter(words, lambda word: F.length(word) >= MIN_WORD_LENGTH)
    )


def join_terms(terms: Column) -> Column:
    """Join terms of at least three characters with spaces, returning null if there are none."""
    valid_terms = F.filter(terms, lambda term: F.length(term) >= MIN_WORD_LENGTH)
    return F.nullif(F.array_join(valid_terms, " "), F.lit(""))


def split_terms(processed_text: Column) -> Column:
    """Split processed text on spaces, dropping empty terms."""
    return F.array_remove(F.split(processed_text, " "), "")
