"""Column expressions over OME-XML image metadata.

Only attributes of the first ``Image`` element describe the slide; a second
``Image`` (the macro photo) is ignored.  Attributes are read with regular
expressions that stay inside the JVM, so no XML document ever reaches
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mis-decoded spelling of the micrometre unit, and its repair.
BROKEN_MICRON = "Âµm"
MICRON = "µm"

_FIRST_IMAGE = r"(?s)<Image[\s>].*?</Image>"
_PIXELS_TAG = r"<Pixels[\s>][^>]*>"
_CHANNEL_TAG = r"<Channel[\s/>][^>]*>"
_PLANE_TAG = r"<Plane[\s/>]"


def repair_units(xml: Column) -> Column:
    """Replace every mis-decoded micrometre sign."""
    return F.replace(xml, F.lit(BROKEN_MICRON), F.lit(MICRON))


def xml_unescape(s: Column) -> Column:
    """Decode the five predefined XML entities."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return s


def xml_escape(s: Column) -> Column:
    """Text as it stands in an XML attribute."""
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        s = F.replace(s, F.lit(ch), F.lit(ent))
    return s


def first_image(xml: Column) -> Column:
    """The text of the first ``Image`` element, or null."""
    return F.nullif(F.regexp_extract(xml, _FIRST_IMAGE, 0), F.lit(""))


def pixels_tag(image: Column) -> Column:
    """The opening ``Pixels`` tag of an ``Image`` element."""
    return F.nullif(F.regexp_extract(image, _PIXELS_TAG, 0), F.lit(""))


def attribute(tag: Column, name: str) -> Column:
    """The decoded value of attribute ``name`` in an opening tag, null if absent."""
    raw = F.regexp_extract(tag, r"\s" + name + r'\s*=\s*"([^"]*)"', 1)
    # regexp_extract gives "" both for a missing and an empty attribute; an
    # empty attribute is recovered by testing for the attribute name itself.
    present = tag.rlike(r"\s" + name + r'\s*=\s*"')
    return F.when(present, xml_unescape(raw))


def int_attribute(tag: Column, name: str) -> Column:
    v = F.trim(attribute(tag, name))
    return F.when(v.rlike(r"^-?\d{1,9}$"), v.cast("int"))


def double_attribute(tag: Column, name: str) -> Column:
    v = F.trim(attribute(tag, name))
    return F.when(v.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"), v.cast("double"))


def bool_attribute(tag: Column, name: str) -> Column:
    v = F.lower(F.trim(attribute(tag, name)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def channel_tags(image: Column) -> Column:
    """Array of the opening ``Channel`` tags of an ``Image``, in document order."""
    return F.regexp_extract_all(image, F.lit(_CHANNEL_TAG), F.lit(0))


def plane_count(image: Column) -> Column:
    return F.size(F.regexp_extract_all(image, F.lit(_PLANE_TAG), F.lit(0)))
