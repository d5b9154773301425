"""Text helpers: whitespace, keys, URLs in post bodies, HTML fragments and product titles."""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL in a post body: "http" or "https", "://", then characters from "!", the ASCII range "$" to "_",
# and "a" to "z". The range "$-_" covers digits, upper case and most punctuation, so trailing "." and ","
# stay in the match while "#" and "~" end it.
URL_PATTERN = r"https?://[!$-_a-z]+"
# Characters removed from each matched URL.
URL_STRIP_CHARS = "[]()"
# The authority of a URL as written: case, "www." and port kept.
URL_DOMAIN_PATTERN = r"^https?://([^/?#]*)"

# Pieces of a text for decoding: a numeric or named entity, other text, or a lone "&".
ENTITY_PIECES = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"
# Characters by entity. Browsers read the numbers 128 to 159 as Windows-1252.
ENTITY_CHARACTERS = {f"&{name}": char for name, char in html5.items() if name.endswith(";")} | {
    f"&#{n};": bytes([n]).decode("cp1252", "replace") for n in range(128, 160)}

# A title token: inch size (digits then a double quote) or series code (capitals, digits, optional capitals).
TITLE_TOKEN_PATTERN = r'[0-9]+"|[A-Z]+[0-9]+[A-Z]*'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Removes surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_key(c: Column | str) -> Column:
    """Lower-cased, stripped join key."""
    return F.lower(strip_ws(c))


def extract_urls(c: Column | str) -> Column:
    """All http(s) URLs of a text, left to right, with brackets and parentheses removed; null gives []."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(URL_PATTERN), 0)
    return F.transform(found, lambda u: F.translate(u, URL_STRIP_CHARS, ""))


def url_domain(c: Column | str) -> Column:
    """Authority of a URL exactly as written."""
    return F.regexp_extract(_col(c), URL_DOMAIN_PATTERN, 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside functions over arrays, where Spark doesn't share results."""
    return F.transform(F.array(value), body)[0]


def _numbered_character(entity: Column) -> Column:
    """The character of a decimal or hexadecimal entity; a number that is none gives U+FFFD."""
    code = F.when(entity.rlike("^&#[xX]"), F.conv(F.regexp_extract(entity, "[xX]([^;]+)", 1), 16, 10)).otherwise(
        F.regexp_extract(entity, "([0-9]+)", 1)).cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")


def decode_entities(c: Column | str) -> Column:
    """Text with every named and numeric entity decoded once, from left to right, so ``&amp;lt;`` gives ``&lt;``."""
    c = _col(c)
    characters = F.from_json(F.lit(json.dumps(ENTITY_CHARACTERS)), "map<string,string>")

    def decoded(piece: Column) -> Column:
        known = F.try_element_at(characters, piece)
        return F.when(~piece.startswith("&"), piece).when(known.isNotNull(), known).when(
            piece.startswith("&#"), _numbered_character(piece)).otherwise(piece)

    pieces = lambda text: F.regexp_extract_all(text, F.lit(ENTITY_PIECES), 0)
    return let(c, lambda text: F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(pieces(text), decoded), "")).otherwise(text))


#: The rest of a tag behind its name; a ``>`` within a quoted attribute doesn't end it.
ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""


def strip_tags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"</?[A-Za-z!]" + ATTRIBUTES + "+>", "")


def class_attr_pattern(tag: str, css_class: str) -> str:
    """Regex for an opening tag whose class list, in quotes of either kind or none, holds ``css_class`` as a whole token."""
    quoted = [rf"{q}(?:[^{q}]*\s)?{css_class}(?:\s[^{q}]*)?{q}" for q in "\"'"]
    return (rf"<(?i:{tag})(?=[\s/]){ATTRIBUTES}?(?<=[\s\"'])(?i:class)\s*=\s*(?:{'|'.join(quoted)}|{css_class}(?=[\s>])){ATTRIBUTES}+>")


def has_element(html: Column | str, tag: str, css_class: str) -> Column:
    return F.contains(_col(html), F.lit(css_class)) & _col(html).rlike("(?s)" + class_attr_pattern(tag, css_class))


def own_element(fragment: Column, tag: str) -> Column:
    """The fragment up to the closing tag of the ``tag`` that it starts with, past the closing tags of nested ones.

    An element that is never closed runs to the fragment's end.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("open"), F.lit(False).alias("done"))

    def add(acc: Column, piece: Column) -> Column:
        still_open = acc["open"] + F.size(F.split(piece, rf"(?i)<{tag}(?=[\s>/])")) - 2
        return F.when(acc["done"], acc).otherwise(F.struct(
            (acc["at"] + 1).alias("at"), still_open.alias("open"), (still_open <= 0).alias("done")))

    upto = lambda pieces: F.array_join(F.slice(pieces, 1, F.aggregate(pieces, start, add, lambda acc: acc["at"])), f"</{tag}>")
    return let(F.split(fragment, rf"(?i)</{tag}\s*>"), upto)


def encoded_text(html: Column | str, tag: str, css_class: str) -> Column:
    """Text of the first element with that class, nested elements included, entities as written; null when absent."""
    found = F.nullif(F.regexp_extract(_col(html), "(?s)" + class_attr_pattern(tag, css_class) + ".*", 0), F.lit(""))
    return strip_tags(own_element(found, tag))


def element_text(html: Column | str, tag: str, css_class: str) -> Column:
    """Text of the first element with that class, nested elements included, entities decoded; null when absent."""
    return decode_entities(encoded_text(html, tag, css_class))


def first_number(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """First number (digits with an optional fraction) once commas are removed; null when none."""
    found = F.regexp_extract(F.replace(_col(c), F.lit(","), F.lit("")), r"[0-9]+(\.[0-9]+)?", 0)
    return F.when(found != "", found.try_cast(dtype))


def title_tokens(c: Column | str) -> Column:
    """Non-overlapping size and code tokens of a product title, left to right; a size is tried first."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TITLE_TOKEN_PATTERN), 0)


def model_from_title(c: Column | str) -> Column:
    """Model id: size digits of the first token (empty if it is a code) followed by the code of the
    second token (empty if it is a size); null with fewer than two tokens."""

    def model(tokens: Column) -> Column:
        first, second = F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(2))
        size_part = F.when(first.endswith('"'), F.regexp_replace(first, '"', "")).otherwise(F.lit(""))
        code_part = F.when(second.endswith('"'), F.lit("")).otherwise(second)
        return F.when(F.size(tokens) >= 2, F.concat(size_part, code_part))

    return let(title_tokens(c), model)
