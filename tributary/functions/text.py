"""Token patterns shared by word counts and text analysis (Java regular expressions).

Java's ``\\s`` and ``\\W`` are ASCII-only, so the patterns spell out the Unicode classes.
"""

# Unicode White_Space code points, plus the information separators U+001C..U+001F that
# many text tools also treat as white space.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A maximal run of characters that are not white space.
WHITESPACE_TOKEN = "[^" + WHITESPACE_CLASS + "]+"

# The same, cut at Unicode white space only.
UNICODE_WHITESPACE_TOKEN = "[^" + WHITESPACE_CLASS.replace(r"\x{1C}-\x{1F}", "") + "]+"

# A run of characters that are not Unicode letters, numbers or underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"

# Standard word token: letters, marks, numbers and underscore; a run continues across one
# ' ’ . : between two letters, or one . , between two digits.
STANDARD_TOKEN = (
    r"[\p{L}\p{M}\p{N}_]+(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{Nd})[.,](?=\p{Nd}))[\p{L}\p{M}\p{N}_]+)*"
)

# Maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"

# Words for keyword tracking: runs of letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{Nd}_]+"
