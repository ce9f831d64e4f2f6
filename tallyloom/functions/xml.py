"""Expressions over line-oriented XML dumps (one ``<row .../>`` per line).

Each data line holds one element whose attributes are ``Name="value"``
pairs with XML-escaped values.  These helpers read such lines with
regular expressions evaluated on the JVM; no XML parser and no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import as_col

# A data line: optional leading white space, then '<row '.
ROW_LINE = r"^\s*<row "
# One attribute: a name preceded by white space, '="', a value without raw quotes, '"'.
ATTRIBUTE = r'\s([^\s="/<>]+)="([^"]*)"'


def is_row_line(line="line") -> Column:
    """True for data lines; declarations and root tags are not data."""
    return as_col(line).rlike(ROW_LINE)


def attribute(line, name: str) -> Column:
    """The still-escaped value of one attribute, or null when it is absent.

    The leading white space in the pattern makes the name match whole, so
    ``Id`` does not match inside ``AccountId``.  Quotes inside values are
    escaped, so the pattern steps over whole quoted values from the start of
    the line; a value that reads like an attribute is never taken for one.
    """
    pattern = r'^(?:[^"]*"[^"]*")*?[^"]*?\s' + name + r'="([^"]*)"'
    return F.get(F.regexp_extract_all(as_col(line), F.lit(pattern), 1), 0)


def attribute_map(line="line") -> Column:
    """All attributes as ``map<string,string>`` of still-escaped values.

    A repeated attribute name keeps its first value (maps may not hold a
    key twice).  Lines without repeats, nearly all of them, take the direct
    ``map_from_arrays`` route; only the others pay for the de-duplication.
    """
    c = as_col(line)
    names = F.regexp_extract_all(c, F.lit(ATTRIBUTE), 1)
    values = F.regexp_extract_all(c, F.lit(ATTRIBUTE), 2)
    pairs = F.arrays_zip(names.alias("k"), values.alias("v"))
    first_only = F.filter(
        pairs, lambda p, i: F.array_position(names, p["k"]) == i + 1)
    return (F.when(F.size(F.array_distinct(names)) == F.size(names),
                   F.map_from_arrays(names, values))
            .otherwise(F.map_from_entries(first_only)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed and written into the plan once
    however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _character(code: Column) -> Column:
    """The character of a code point, or null if there is none."""
    valid_code = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    # The decoder would take U+FEFF for a byte-order mark and drop it.
    return F.when(code == 0xFEFF, F.lit("\ufeff")).when(
        valid_code, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def _decode_reference(ref: Column) -> Column:
    """Character for one entity name or numeric reference (without & and ;)."""
    # Leading zeros mean nothing; beyond them the last code point has 6
    # hexadecimal or 7 decimal digits.
    hexadecimal = F.regexp_extract(ref, "^#[xX]0*([0-9a-fA-F]{1,6})$", 1)
    decimal = F.regexp_extract(ref, "^#0*([0-9]{1,7})$", 1)
    code = F.coalesce(F.conv(F.nullif(hexadecimal, F.lit("")), 16, 10), F.nullif(decimal, F.lit("")))
    names = F.create_map(*[F.lit(text) for entity, char in _NAMED_ENTITIES for text in (entity[1:-1], char)])
    return F.coalesce(F.try_element_at(names, ref), _bound(code.cast("long"), _character))


# An entity at the start of the text that followed an '&'.
_ENTITY_HEAD = r"^(lt|gt|amp|quot|apos|#[xX][0-9a-fA-F]+|#[0-9]+);"


# Character references so common in dumps (line breaks and tabs) that they
# are decoded by plain replacement; each turns into a character that
# cannot start another entity.
_COMMON_REFERENCES = (("&#xA;", "\n"), ("&#xa;", "\n"), ("&#10;", "\n"),
                      ("&#xD;", "\r"), ("&#xd;", "\r"), ("&#13;", "\r"),
                      ("&#x9;", "\t"), ("&#9;", "\t"))
# The predefined entities; '&amp;' comes last so that its '&' is never
# read again.
_NAMED_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                   ("&amp;", "&"))


def _replace_all(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _general_unescape(c: Column) -> Column:
    """Single-pass decoder for any mix of entities and references.

    The text is cut at every '&' and each piece decodes at most its own
    leading entity, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
    """
    pieces = F.split(c, "&", -1)

    def decode_piece(piece: Column) -> Column:
        return _bound(F.regexp_extract(piece, _ENTITY_HEAD, 1), lambda ref: F.coalesce(
            F.concat(_decode_reference(ref), F.substring(piece, F.length(ref) + 2, F.lit(1 << 30))),
            F.concat(F.lit("&"), piece)))

    tail = F.transform(F.slice(pieces, 2, F.size(pieces)), decode_piece)
    return F.concat(F.get(pieces, 0), F.array_join(tail, ""))


def xml_unescape(text) -> Column:
    """Decode XML entities exactly once.

    Handles ``&lt; &gt; &amp; &quot; &apos;`` and decimal or hexadecimal
    character references (``&#10;``, ``&#xA;``); unknown entities stay as
    written.  Text without '&' is returned untouched.  Text whose only
    references are line breaks and tabs is decoded by a chain of plain
    replacements (the predefined entities with '&amp;' last); any other
    reference sends the text through the general single-pass decoder.
    """
    c = as_col(text)
    common = _replace_all(c, _COMMON_REFERENCES)
    return (F.when(~c.contains("&"), c)
            .when(~common.contains("&#"), _replace_all(common, _NAMED_ENTITIES))
            .otherwise(_general_unescape(c)))


def bracketed_items(text) -> Column:
    """The texts inside each ``<...>`` of a decoded tag list, in order."""
    return F.regexp_extract_all(as_col(text), F.lit(r"<([^<>]*)>"), 1)
