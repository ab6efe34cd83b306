"""Reading fields of the export's JSON object columns.

Each object column is parsed once into ``map<string,string>``: a key with
an explicit ``null`` is present with a NULL value, scalars keep their JSON
text, and text that is not a JSON object gives a NULL map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys each object column must hold for the flatten step to accept a visit.
REQUIRED_KEYS: dict[str, list[str]] = {
    "device": ["browser", "operatingSystem", "isMobile", "deviceCategory"],
    "geoNetwork": ["country", "city", "region"],
    "trafficSource": ["source", "medium"],
    "totals": [],
}

# The geography placeholder is any city or region text containing this word.
GEO_PLACEHOLDER = "available"
# Whole-value recodes of the traffic source and medium.
DIRECT_SOURCE = ("(direct)", "direct")
NO_MEDIUM = "(none)"


def strict_json(text: Column) -> Column:
    """The one JSON value that a text holds, as a variant; NULL if anything else is in it.

    The parser stops after the first value. Inside brackets it has to reach the
    end of the text, and no text closes both kinds of bracket early.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def json_map(text: Column) -> Column:
    """A JSON object's keys and scalar text; NULL when not exactly one JSON object."""
    is_object = F.schema_of_variant(strict_json(text)).startswith("OBJECT")
    return F.when(is_object, F.from_json(text, "map<string,string>"))


def holds_keys(m: Column, keys: list[str]) -> Column:
    """True when the parsed object exists and holds every key (explicit null included)."""
    ok = m.isNotNull()
    for k in keys:
        ok = ok & F.map_contains_key(m, k)
    return F.coalesce(ok, F.lit(False))


def field(m: Column, key: str) -> Column:
    """A key's text, NULL when the key is absent, null or the object is unparsable."""
    return F.try_element_at(m, F.lit(key))


def geo_clean(text: Column) -> Column:
    """NULL for the demo placeholder (text containing ``available``, case-sensitive)."""
    return F.when(~text.contains(GEO_PLACEHOLDER), text)


def source_clean(text: Column) -> Column:
    """``(direct)`` becomes ``direct``; other values stay."""
    return F.when(text == DIRECT_SOURCE[0], F.lit(DIRECT_SOURCE[1])).otherwise(text)


def medium_clean(text: Column) -> Column:
    """``(none)`` becomes NULL; other values stay."""
    return F.when(text != NO_MEDIUM, text)


def count_field(m: Column, key: str) -> Column:
    """An integer measure given as text; 0 when absent."""
    return F.coalesce(field(m, key).try_cast("long"), F.lit(0).cast("long"))


def micro_units(m: Column, key: str) -> Column:
    """An integer amount in micro-units as currency units; 0 when absent."""
    return F.coalesce(field(m, key).try_cast("long") / F.lit(1_000_000.0), F.lit(0.0))


def first_visit_flag(m: Column) -> Column:
    """``newVisits`` equal to 1; false when absent."""
    return F.coalesce(field(m, "newVisits").try_cast("long") == 1, F.lit(False))
