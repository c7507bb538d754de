"""Native expressions for the host and the visible lines of a web page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|li|main"
    "|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# The commonest character references. The ampersand comes last so that nothing is decoded twice.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}
# An element that is never closed runs to the end, as in a browser, so no text is scanned twice.
_INVISIBLE_CONTENT_PATTERN = (
    r"(?s)<(?:!--.*?(?:-->|\z)|(?i:(script|style)\b.*?(?:</\1\s*>|\z)))"
)


def extract_host(url: Column | str) -> Column:
    """The lower-case host of an absolute URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """A page without markup, scripts and comments, with a line for each block. Null stays null."""
    text = F.regexp_replace(html, _INVISIBLE_CONTENT_PATTERN, "")
    text = F.regexp_replace(text, rf"</?(?i:{_BLOCK_TAGS})(?:[\s/][^<>]*+)?>", "\n")
    text = F.regexp_replace(text, "<[A-Za-z/!?][^<>]*+>", "")
    for reference, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return F.array_join(F.array_remove(F.split(text, "\n"), ""), "\n")
