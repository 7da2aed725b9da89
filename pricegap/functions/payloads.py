"""Parse JSON responses from the marketplace and the retailer.

Bodies are parsed as VARIANT rather than as structs, because a struct cannot distinguish a missing field from a
JSON null, and the stock flags depend on that difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    exists,
    get,
    is_variant_null,
    isnotnull,
    lit,
    reverse,
    rlike,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pricegap.functions.binding import let
from pricegap.functions.records import coalesce_false, make_struct
from pricegap.functions.text import to_integer

# Schemas of the fields read from the retailer's option and inventory arrays.
_OPTION_SCHEMA = "struct<no: variant, optionValues: array<struct<name: string>>>"
_STOCK_ENTRY_SCHEMA = "struct<productVariantId: variant, outOfStock: variant>"


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session's VARIANT parser to keep the last value of a duplicate key, and return ``df`` unchanged.

    JSON allows duplicate keys, but Spark rejects them by default and has no per-expression option.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_body(text: Column | str) -> Column:
    """Parse ``text`` as a VARIANT; null unless it is exactly one JSON value. See :func:`allow_duplicate_json_keys`.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in a
    two-element array with its own hash as a sentinel. Finding the sentinel second confirms all input was consumed.
    """
    sentinel = xxhash64(text).cast("string")
    pair = _get_array(
        try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]"))), "$"
    )
    return let(
        pair, lambda values: when(to_json(get(values, 1)) == sentinel, values[0])
    )


def parse_catalog_page(body: Column | str) -> Column:
    """Parse a catalog page into a ``(total, items)`` struct; null unless the body is a JSON object.

    Each item is ``(spu_id, item)``, where ``item`` is the element serialized as JSON.
    """

    def parse_item(element: Column) -> Column:
        return make_struct(
            spu_id=_get_integer(element, "$.spuId"), item=to_json(element)
        )

    def parse_page(document: Column) -> Column:
        total = coalesce(_get_integer(document, "$.data.total"), lit(0))
        items = transform(_get_array(document, "$.data.merchantSpuDtoList"), parse_item)
        return when(document.isNotNull(), make_struct(total=total, items=items))

    return when(rlike(body, lit(r"\A\s*\{")), let(parse_body(body), parse_page))


def parse_stock_by_size(
    option_bodies: Column | str, inventory_bodies: Column | str
) -> Column:
    """Parse the responses from one page visit into an array of ``(size, available)``, in option order.

    Each option uses its last inventory entry, or has unknown stock if there is none. Returns null if the options
    request was unsuccessful or any entry is missing its id, which is the join key.
    """
    options = transform(
        _parse_response_array(option_bodies, "$.data.optionItems", _OPTION_SCHEMA),
        _parse_option,
    )
    inventory = transform(
        _parse_response_array(inventory_bodies, "$.data", _STOCK_ENTRY_SCHEMA),
        _parse_stock_entry,
    )
    responses = make_struct(options=options, newest_first=reverse(inventory))
    return let(
        responses,
        lambda parsed: _join_by_option_id(parsed["options"], parsed["newest_first"]),
    )


def _join_by_option_id(options: Column, inventory: Column) -> Column:
    def lookup_stock(option: Column, ids: Column) -> Column:
        entry = get(inventory, (array_position(ids, option["id"]) - 1).cast("int"))
        return make_struct(size=option["size"], available=entry["available"])

    def has_null_id(entries: Column) -> Column:
        return coalesce_false(exists(entries, lambda entry: entry["id"].isNull()))

    options_with_size = F.filter(options, lambda option: option["size"] != "")
    joined = let(
        inventory["id"],
        lambda ids: transform(
            options_with_size, lambda option: lookup_stock(option, ids)
        ),
    )
    return when(~has_null_id(options) & ~has_null_id(inventory), joined)


def _parse_option(option: Column) -> Column:
    """Parse an option into ``(id, size)``. Ids are serialized as JSON so that 1, "1" and null remain distinct."""
    return make_struct(
        id=to_json(option["no"]), size=get(option["optionValues"], 0)["name"]
    )


def _parse_stock_entry(entry: Column) -> Column:
    """Parse an inventory entry: available if ``outOfStock`` is false or null, sold out if it is true or absent."""
    out_of_stock = entry["outOfStock"]
    available = coalesce_false(
        is_variant_null(out_of_stock) | ~out_of_stock.try_cast("boolean")
    )
    return make_struct(id=to_json(entry["productVariantId"]), available=available)


def _parse_response_array(bodies: Column | str, path: str, element_type: str) -> Column:
    """Extract the array at ``path`` from the first valid JSON body; null unless that body reports success."""

    def extract_if_successful(body: Column) -> Column:
        succeeded = try_variant_get(body, "$.meta.result", "string") == "SUCCESS"
        return when(succeeded, _get_array(body, path, element_type))

    valid_bodies = F.filter(transform(bodies, parse_body), isnotnull)
    return let(get(valid_bodies, 0), extract_if_successful)


def _get_array(value: Column, path: str, element_type: str = "variant") -> Column:
    return try_variant_get(value, path, f"array<{element_type}>")


def _get_integer(value: Column, path: str) -> Column:
    return to_integer(to_json(try_variant_get(value, path, "variant")))
