"""Column expressions for text cleaning and tokenization."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four cleaning patterns, in the order they are applied.
HTML_TAG_PATTERN = "<[^>]*>"
NO_BREAK_SPACE = "&nbsp;"
LINE_FEED = "\n"
# Java matches this character class slightly faster with the letters listed than as "[^a-zA-Z ]".
NON_INDEXED_CHAR_PATTERN = f"[^{ascii_letters} ]"


def strip_markup(html: Column | str) -> Column:
    """Strip HTML tags and replace ``&nbsp;`` with a space. Other entities are left unchanged."""
    # Capture and restore an unclosed "<"; otherwise each one would rescan to the end of the text.
    without_tags = F.regexp_replace(html, f"{HTML_TAG_PATTERN}|(<[^>]*)", "$1")
    return F.replace(without_tags, F.lit(NO_BREAK_SPACE), F.lit(" "))


def clean_text(html: Column | str) -> Column:
    """Reduce HTML to ASCII letters and spaces, preserving case.

    Only ``&nbsp;`` and line feeds become spaces. Tags, tabs, digits and accented letters are
    removed, which concatenates the surrounding letters: ``<p>a</p><p>b</p>`` becomes ``ab``.
    """
    single_line = F.replace(strip_markup(html), F.lit(LINE_FEED), F.lit(" "))
    return F.regexp_replace(single_line, f"{NON_INDEXED_CHAR_PATTERN}+", "")


def has_words(html: Column | str) -> Column:
    """Check whether ``clean_text`` would keep any letter, short-circuiting at the first one."""
    # Cleaning strips tags first, so an "&nbsp;" with tags between its characters is also a space.
    nbsp_pattern = f"(?:{HTML_TAG_PATTERN})*+".join(NO_BREAK_SPACE)
    markup_prefix_pattern = f"(?:{HTML_TAG_PATTERN}|{nbsp_pattern}|[^a-zA-Z<])*+"
    # No tag can follow an unclosed "<". Trying each later "<" would rescan to the end of the text.
    non_letter_pattern = f"(?:{NO_BREAK_SPACE}|[^a-zA-Z])*+"
    return F.rlike(html, F.lit(f"^{markup_prefix_pattern}{non_letter_pattern}[a-zA-Z]"))


def tokens(cleaned_text: Column | str) -> Column:
    """Split cleaned text into ordered tokens, with no case folding, stemming or stop-word removal."""
    return F.array_remove(F.split(cleaned_text, " "), "")


def has_visible_text(text: Column | str) -> Column:
    """Check for any character above U+0020, i.e. more than just spaces and control characters."""
    return F.rlike(text, F.lit(r"[^\x00-\x20]"))
