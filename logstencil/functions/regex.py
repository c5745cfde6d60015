r"""Unicode-aware regular expressions for Spark.

Throughout the library ``\d`` is any decimal digit, ``\w`` any letter, number or underscore, and
``\s`` Unicode whitespace plus U+001C to U+001F, as in Python. The JVM's own Unicode mode differs
(for example, it treats combining marks as word characters) and is several times slower, so the
shorthands are expanded into explicit character classes instead.
"""

import re

# U+10400 is already matched as a letter. Including one character beyond U+FFFF makes JVM
# lookbehinds step by whole code points rather than by halves of a surrogate pair.
_WORD_CHARS = "\\p{L}\\p{N}_\U00010400"
_SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_JVM_TRANSLATIONS = {
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
    r"\w": f"[{_WORD_CHARS}]",
    r"\W": f"[^{_WORD_CHARS}]",
    r"\s": f"[{_SPACE_CHARS}]",
    r"\S": f"[^{_SPACE_CHARS}]",
    r"\b": f"(?:(?![{_WORD_CHARS}])(?<=[{_WORD_CHARS}])|(?=[{_WORD_CHARS}])(?<![{_WORD_CHARS}]))",
    r"\B": f"(?:(?=[{_WORD_CHARS}])(?<=[{_WORD_CHARS}])|(?![{_WORD_CHARS}])(?<![{_WORD_CHARS}]))",
    r"\Z": r"\z",
    "(?P<": "(?<",
}
_SHORTHAND = re.compile(r"\\.|\(\?P<", re.DOTALL)
_LEADING_WORD = re.compile(
    r"\\b(?P<atom>\\d|\[(?:[0-9]-[0-9]|[a-z]-[a-z]|[A-Z]-[A-Z])+\])"
    r"(?P<repeat>\+|\{[1-9][0-9]*(?:,[0-9]*)?\})"
)
_LEADING_LITERAL = re.compile(r"\\b(?P<word>[0-9A-Za-z_]+)(?![*+?{]|\\Q)")
# UNIX_LINES (only a line feed ends a line) and UNICODE_CASE (Unicode-aware case folding).
_FLAGS = "(?du)"


def _defer_leading_boundary(pattern: str) -> str:
    r"""Rewrite ``\b\d+`` as ``\d(?<!\w.)\d*``, so the word boundary is checked only at digits.

    Likewise ``\bGET`` becomes ``GET(?<!\wGET)``, which checks it only where the literal occurs.
    """
    if literal := _LEADING_LITERAL.match(pattern):
        return rf"{literal['word']}(?<!\w{literal['word']}){pattern[literal.end() :]}"
    match = _LEADING_WORD.match(pattern)
    if not match:
        return pattern
    decremented_quantifier = re.sub(
        "[0-9]+", lambda n: str(int(n[0]) - 1), match["repeat"]
    ).replace("+", "*")
    return rf"{match['atom']}(?<!\w.){match['atom']}{decremented_quantifier}{pattern[match.end() :]}"


def to_jvm_regex(pattern: str) -> str:
    """Translate ``pattern`` into a JVM regex with the semantics in the module docstring."""
    optimized = _defer_leading_boundary(pattern)
    return _FLAGS + _SHORTHAND.sub(
        lambda match: _JVM_TRANSLATIONS.get(match[0], match[0]), optimized
    )
