"""Minimal regex-based HTML parsing for link and image attributes.

Groups use possessive quantifiers, so a page is scanned once from left to right and matching avoids deep recursion.
"""

import json
import re
from html import unescape
from html.entities import html5
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from pricegap.functions.binding import let
from pricegap.functions.text import first_match

# Matches everything after a tag name, through the first ">" outside a quoted value.
_REST_OF_TAG = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>"""
# Matches the optional "=" and quoted or unquoted value after an attribute name.
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
# Matches everything after the "<" of a comment, script or style element, whose contents are not markup.
_REST_OF_COMMENT_OR_RAW_TEXT = (
    r"(?is:!--.*?(?:-->|\z)|script[\s>].*?(?:</script|\z)|style[\s>].*?(?:</style|\z))"
)

# All named HTML entities, grouped by first letter because Spark map lookups are linear scans.
_NAMED_ENTITIES = {
    letter: {name: html5[name] for name in html5 if name[0] == letter}
    for letter in ascii_letters
}

# HTML maps numeric character references 128 to 159 to Windows-1252 characters.
_WINDOWS_1252 = "".join(unescape(f"&#{number};") for number in range(128, 160))


def _skip_to_attribute_pattern(name: str) -> str:
    """Build a regex that skips a tag's other attributes and their values, then consumes ``name``."""
    name_pattern = rf"(?i:{re.escape(name)})(?=[\s/>=])"
    return rf"(?:[\s/]*+(?!{name_pattern})[^\s/>=]++{_ATTRIBUTE_VALUE})*+[\s/]*+{name_pattern}"


def _skip_to_tag_pattern(tag_pattern: str) -> str:
    """Build a regex that skips text, whole tags, comments, scripts and style sheets until ``tag_pattern`` matches."""
    return rf"(?:[^<]++|(?!{tag_pattern})<(?:{_REST_OF_COMMENT_OR_RAW_TEXT}|\w++{_REST_OF_TAG})?+)*+"


def extract_links_by_class(html: Column | str, css_class: str) -> Column:
    """Extract the raw HTML of each ``a`` element with the given CSS class, in document order.

    Links cannot be nested, so an unclosed link ends where the next one starts.
    """
    token = re.escape(css_class)
    # Inside single or double quotes, skip other classes until one equals the token.
    quoted_pattern = "|".join(
        rf"{quote}\s*+(?:(?!{token}[\s{quote}])[^\s{quote}]++\s*+)*+{token}"
        for quote in "\"'"
    )
    tag_pattern = rf"<[aA](?=\s){_skip_to_attribute_pattern('class')}\s*+=\s*+(?:{quoted_pattern}|{token}[\s>])"
    content_pattern = _skip_to_tag_pattern(r"</?[aA][\s/>]")
    return regexp_extract_all(
        html,
        lit(
            rf"\G{_skip_to_tag_pattern(tag_pattern)}(<[aA]{_REST_OF_TAG}{content_pattern})"
        ),
        1,
    )


def extract_first_image(element: Column) -> Column:
    """Extract the first ``img`` tag from an element's raw HTML, or null if there is none."""
    tag_pattern = r"<(?i:img)(?=[\s/>])"
    return first_match(
        element, rf"\A{_skip_to_tag_pattern(tag_pattern)}({tag_pattern}{_REST_OF_TAG})"
    )


def attribute(element: Column, name: str) -> Column:
    """Extract a raw attribute value from the opening tag: null if the attribute is absent, empty if it has no value."""
    # The character before the captured value determines its closing delimiter.
    value_pattern = (
        r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<=[=\s])[^\s>]*+|)"""
    )
    return first_match(
        element, rf"\A<\w++{_skip_to_attribute_pattern(name)}{value_pattern}"
    )


def decode_characters(text: Column) -> Column:
    """Decode named (``&name;``), decimal (``&#39;``) and hex (``&#x27;``) HTML entities in a single pass."""
    tokens = regexp_extract_all(
        text, lit(r"&#[0-9]+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}*[;=]?|[^&]+"), 0
    )
    return when(
        text.contains("&"), array_join(transform(tokens, _decode_entity), "")
    ).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    entities_by_letter = from_json(
        lit(json.dumps(_NAMED_ENTITIES)), "map<string,map<string,string>>"
    )
    entity_map = try_element_at(entities_by_letter, substring(piece, 2, 1))
    code_point = coalesce(
        first_match(piece, r"\A&#0*([0-9]{1,9});?\z"),
        conv(first_match(piece, r"\A&#[xX]0*(\p{XDigit}{1,8});?\z"), 16, 10),
    )
    decoded = when(
        piece.startswith("&#"), let(code_point.cast("bigint"), _decode_code_point)
    ).when(piece.startswith("&"), try_element_at(entity_map, substr(piece, lit(2))))
    return coalesce(decoded, piece)


def _decode_code_point(number: Column) -> Column:
    """Decode an HTML numeric character reference, using the replacement character for invalid code points."""
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(number), 8, "0")))
    return (
        when(
            (number == 0) | (number > 0x10FFFF) | number.between(0xD800, 0xDFFF),
            chr(0xFFFD),
        )
        .when(
            number.between(128, 159),
            substr(lit(_WINDOWS_1252), (number - 127).cast("int"), lit(1)),
        )
        .otherwise(decode(utf32, "UTF-32"))
    )
